SELECT node_id, col_name_list FROM snapshot WHERE node_id IS NOT NULL
UNION ALL
SELECT node_id, col_name_list FROM stored_snapshot
WHERE node_id IS NULL OR node_id NOT IN (SELECT node_id FROM snapshot WHERE node_id IS NOT NULL)
