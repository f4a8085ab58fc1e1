SELECT ts, node_id, orig_h, orig_p, col_name_list
FROM (SELECT DISTINCT "timestamp", orig_h, orig_p, resp_h, resp_p, cmd, ts, node_id, col_name_list FROM parsed_keyed)
