SELECT date_trunc('second', ts) AS ts, node_id, orig_h, orig_p, col_name_list FROM events
