SELECT node_id, CAST(len(col_name_list) AS BIGINT) AS n_columns FROM snapshot
WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM events WHERE node_id IS NOT NULL)
