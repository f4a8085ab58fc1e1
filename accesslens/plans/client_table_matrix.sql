WITH e AS (SELECT * FROM events WHERE orig_h IS NOT NULL AND node_id IS NOT NULL),
c AS (SELECT orig_h, node_id, count(DISTINCT x) AS n_columns
      FROM (SELECT orig_h, node_id, unnest(col_name_list) AS x FROM e WHERE col_name_list IS NOT NULL)
      GROUP BY ALL)
SELECT e.orig_h, e.node_id, count(*) AS n_events, coalesce(any_value(c.n_columns), 0) AS n_columns,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e LEFT JOIN c USING (orig_h, node_id) GROUP BY e.orig_h, e.node_id
