SELECT ts, node_id, orig_h, orig_p, col_name_list, CAST(ts AS DATE) AS event_date FROM stored
UNION ALL SELECT ts, node_id, orig_h, orig_p, col_name_list, CAST(ts AS DATE) AS event_date FROM events
