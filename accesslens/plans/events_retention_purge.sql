SELECT ts, node_id, orig_h, orig_p, col_name_list FROM stored
WHERE ts >= (SELECT max(ts) FROM stored) - INTERVAL 30 DAY
