SELECT orig_h, node_id, min(ts) AS first_ts, count(*) AS n_events FROM events e
WHERE orig_h IS NOT NULL AND node_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.orig_h = e.orig_h AND s.node_id = e.node_id)
GROUP BY orig_h, node_id
