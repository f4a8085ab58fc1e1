WITH a AS (SELECT node_id, ts FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL
           UNION ALL SELECT node_id, ts FROM stored WHERE ts IS NOT NULL AND node_id IS NOT NULL),
last AS (SELECT node_id, max(ts) AS last_ts FROM a GROUP BY node_id),
latest AS (SELECT max(ts) AS as_of FROM events WHERE ts IS NOT NULL AND node_id IS NOT NULL)
SELECT n.node_id, last.last_ts FROM (SELECT DISTINCT node_id FROM snapshot WHERE node_id IS NOT NULL) n
LEFT JOIN last USING (node_id)
WHERE last.last_ts IS NULL OR last.last_ts < (SELECT as_of FROM latest) - INTERVAL 14 DAY
