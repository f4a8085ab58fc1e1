SELECT node_id, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_events
FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL
GROUP BY ALL
