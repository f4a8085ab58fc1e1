WITH e AS (SELECT orig_h, ts, node_id FROM events WHERE ts IS NOT NULL AND orig_h IS NOT NULL),
t AS (SELECT orig_h, ts, lag(ts) OVER (PARTITION BY orig_h ORDER BY ts) AS prev
      FROM (SELECT DISTINCT orig_h, ts FROM e)),
s AS (SELECT orig_h, ts,
             sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY orig_h ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM t)
SELECT e.orig_h, min(e.ts) AS session_start, max(e.ts) AS session_end, count(*) AS n_events,
       count(DISTINCT e.node_id) AS n_nodes
FROM e JOIN s USING (orig_h, ts) GROUP BY e.orig_h, s.sid
