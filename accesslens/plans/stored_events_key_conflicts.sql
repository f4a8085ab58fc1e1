SELECT ts, node_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT ts, node_id, orig_h, orig_p, col_name_list, count(*) AS n FROM stored
      WHERE ts IS NOT NULL AND node_id IS NOT NULL GROUP BY ALL)
GROUP BY ts, node_id HAVING sum(n) >= 2
