WITH t AS (SELECT ts, node_id, orig_h, orig_p, col_name_list, count(*) AS n_today FROM events GROUP BY ALL),
s AS (SELECT ts, node_id, orig_h, orig_p, col_name_list, count(*) AS n_stored FROM stored GROUP BY ALL)
SELECT t.*, s.n_stored FROM t JOIN s
  ON t.ts IS NOT DISTINCT FROM s.ts AND t.node_id IS NOT DISTINCT FROM s.node_id
 AND t.orig_h IS NOT DISTINCT FROM s.orig_h AND t.orig_p IS NOT DISTINCT FROM s.orig_p
 AND t.col_name_list IS NOT DISTINCT FROM s.col_name_list
