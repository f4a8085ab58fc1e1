SELECT ts, node_id, orig_h, orig_p, col_name_list FROM events
WHERE ts IS NOT NULL AND node_id IS NOT NULL AND col_name_list IS NOT NULL
