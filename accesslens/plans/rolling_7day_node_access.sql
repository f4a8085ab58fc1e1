WITH d AS (SELECT node_id, CAST(ts AS DATE) AS event_date, count(*) AS n_day FROM events
           WHERE ts IS NOT NULL AND node_id IS NOT NULL GROUP BY ALL)
SELECT node_id, event_date, n_day,
       CAST(sum(n_day) OVER (PARTITION BY node_id ORDER BY event_date
                        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM d
