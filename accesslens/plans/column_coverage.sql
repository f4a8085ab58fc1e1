WITH cat AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM snapshot WHERE node_id IS NOT NULL),
r AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM events WHERE node_id IS NOT NULL AND col_name_list IS NOT NULL),
per AS (SELECT s.node_id,
               (SELECT count(*) FROM cat WHERE cat.node_id = s.node_id AND cat.col_name IS NOT NULL) AS n_columns,
               (SELECT count(*) FROM cat WHERE cat.node_id = s.node_id AND cat.col_name IS NOT NULL
                  AND EXISTS (SELECT 1 FROM r WHERE r.node_id = cat.node_id AND (r.col_name = cat.col_name OR r.col_name = '*'))) AS n_read,
               (SELECT count(*) FROM events e WHERE e.node_id = s.node_id) AS n_events
        FROM (SELECT DISTINCT node_id FROM snapshot WHERE node_id IS NOT NULL) s)
SELECT node_id, n_columns, n_read, CASE WHEN n_columns > 0 THEN n_read / n_columns END AS coverage, n_events FROM per
