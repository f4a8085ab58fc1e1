SELECT node_id, count(*) AS n_events, count(DISTINCT orig_h) AS n_clients, min(ts) AS first_ts, max(ts) AS last_ts
FROM events WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM snapshot WHERE node_id IS NOT NULL)
GROUP BY node_id
