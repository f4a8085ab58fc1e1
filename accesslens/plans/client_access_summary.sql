SELECT orig_h, count(*) AS n_statements, count(DISTINCT node_id) AS n_nodes,
       count(DISTINCT CASE WHEN resp_h IS NOT NULL AND resp_p IS NOT NULL THEN (resp_h, resp_p) END) AS n_servers,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE malformed) AS n_malformed
FROM parsed_keyed WHERE orig_h IS NOT NULL GROUP BY orig_h
