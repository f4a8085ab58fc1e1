SELECT resp_h, resp_p, count(*) AS n_statements, count(DISTINCT orig_h) AS n_clients
FROM query_log q WHERE resp_h IS NOT NULL AND resp_p IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM column_catalog c WHERE c.host = q.resp_h AND c.port = q.resp_p)
GROUP BY resp_h, resp_p
