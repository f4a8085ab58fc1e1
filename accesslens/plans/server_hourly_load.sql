SELECT resp_h, resp_p, date_trunc('hour', ts) AS hour_start, count(*) AS n_statements,
       count(DISTINCT orig_h) AS n_clients, count(DISTINCT node_id) AS n_nodes,
       count(*) FILTER (WHERE malformed) AS n_malformed
FROM parsed_keyed
WHERE resp_h IS NOT NULL AND resp_p IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
