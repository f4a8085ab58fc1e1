WITH e AS (SELECT DISTINCT resp_h, resp_p, orig_h, ts FROM parsed
           WHERE resp_h IS NOT NULL AND resp_p IS NOT NULL AND orig_h IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY resp_h, resp_p, orig_h ORDER BY ts) AS prev FROM e),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY resp_h, resp_p, orig_h ORDER BY ts) AS k FROM g),
s AS (SELECT resp_h, resp_p, orig_h, min(ts) AS a, max(ts) AS b FROM n GROUP BY resp_h, resp_p, orig_h, k),
o AS (SELECT x.resp_h, x.resp_p, x.a, count(*) AS n
      FROM (SELECT DISTINCT resp_h, resp_p, a FROM s) x
      JOIN s y ON y.resp_h = x.resp_h AND y.resp_p = x.resp_p AND y.a <= x.a AND y.b >= x.a
      GROUP BY x.resp_h, x.resp_p, x.a),
p AS (SELECT resp_h, resp_p, max(n) AS peak FROM o GROUP BY resp_h, resp_p),
c AS (SELECT resp_h, resp_p, count(*) AS n_sessions FROM s GROUP BY resp_h, resp_p)
SELECT p.resp_h, p.resp_p, c.n_sessions, p.peak AS peak_sessions, min(o.a) AS peak_ts
FROM p JOIN o ON o.resp_h = p.resp_h AND o.resp_p = p.resp_p AND o.n = p.peak
JOIN c ON c.resp_h = p.resp_h AND c.resp_p = p.resp_p
GROUP BY p.resp_h, p.resp_p, c.n_sessions, p.peak
