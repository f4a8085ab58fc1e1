WITH r AS (SELECT e.node_id, e.orig_h, unnest(list_distinct(e.col_name_list)) AS col_name
           FROM events e JOIN snapshot s ON e.node_id = s.node_id WHERE e.col_name_list IS NOT NULL),
cat AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM snapshot WHERE node_id IS NOT NULL)
SELECT node_id, col_name, count(*) AS n_events, count(DISTINCT orig_h) AS n_clients
FROM r WHERE col_name <> '*' AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.node_id = r.node_id AND cat.col_name = r.col_name)
GROUP BY ALL
