SELECT event_date, CAST(rank AS INTEGER) AS rank, node_id, n_events FROM (
  SELECT event_date, node_id, n_events,
         row_number() OVER (PARTITION BY event_date ORDER BY n_events DESC, node_id ASC) AS rank
  FROM (SELECT CAST(ts AS DATE) AS event_date, node_id, count(*) AS n_events FROM events
        WHERE ts IS NOT NULL AND node_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
