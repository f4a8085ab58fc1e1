-- log: gateway_log
WITH e AS (SELECT orig_h, CAST(ts AS DATE) AS event_date FROM events WHERE ts IS NOT NULL AND orig_h IS NOT NULL),
dates AS (SELECT DISTINCT event_date FROM e),
clients AS (SELECT DISTINCT orig_h FROM e),
counts AS (SELECT orig_h, event_date, count(*) AS n FROM e GROUP BY ALL),
grid AS (SELECT c.orig_h, d.event_date, coalesce(n, 0) AS n
         FROM clients c CROSS JOIN dates d LEFT JOIN counts k ON k.orig_h = c.orig_h AND k.event_date = d.event_date),
z AS (SELECT orig_h, event_date, n,
             (n - avg(n) OVER (PARTITION BY orig_h)) / stddev_pop(n) OVER (PARTITION BY orig_h) AS z,
             stddev_pop(n) OVER (PARTITION BY orig_h) AS sd
      FROM grid)
SELECT orig_h, event_date, n AS n_events, z FROM z WHERE sd > 0 AND abs(z) > 3
