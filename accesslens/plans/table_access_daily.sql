WITH e AS (SELECT *, CAST(ts AS DATE) AS event_date FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL),
c AS (SELECT node_id, event_date, count(DISTINCT x) AS n_columns
      FROM (SELECT node_id, event_date, unnest(col_name_list) AS x FROM e WHERE col_name_list IS NOT NULL)
      GROUP BY ALL)
SELECT e.node_id, e.event_date, count(*) AS n_events, count(DISTINCT orig_h) AS n_clients,
       coalesce(any_value(c.n_columns), 0) AS n_columns
FROM e LEFT JOIN c USING (node_id, event_date) GROUP BY e.node_id, e.event_date
