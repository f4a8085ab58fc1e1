SELECT node_id, count(DISTINCT (host, port, db_name, tab_name)) AS n_tuples, count(*) AS n_rows
FROM catalog_keyed
WHERE host IS NOT NULL AND port IS NOT NULL AND db_name IS NOT NULL AND tab_name IS NOT NULL
GROUP BY node_id HAVING count(DISTINCT (host, port, db_name, tab_name)) >= 2
