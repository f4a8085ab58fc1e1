WITH k AS (SELECT 'millis' AS time_precision, ts AS t, node_id FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL
           UNION ALL SELECT 'seconds', date_trunc('second', ts), node_id FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL),
g AS (SELECT time_precision, t, node_id, count(*) AS n FROM k GROUP BY ALL)
SELECT time_precision, count(*) AS n_keys, count(*) FILTER (WHERE n >= 2) AS n_shared_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS n_events_in_shared
FROM g GROUP BY time_precision
