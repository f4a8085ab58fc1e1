WITH cat AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM snapshot WHERE node_id IS NOT NULL),
r AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM events WHERE node_id IS NOT NULL AND col_name_list IS NOT NULL)
SELECT node_id, col_name FROM cat
WHERE col_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.node_id = cat.node_id AND (r.col_name = cat.col_name OR r.col_name = '*'))
