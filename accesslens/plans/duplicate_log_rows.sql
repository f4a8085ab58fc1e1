SELECT "timestamp", orig_h, orig_p, resp_h, resp_p, cmd, count(*) AS copies
FROM query_log GROUP BY ALL HAVING count(*) >= 2
