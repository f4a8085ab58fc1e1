-- log: (SELECT * FROM query_log UNION ALL SELECT * EXCLUDE (received_at) FROM gateway_log)
WITH drift AS (
WITH t AS (SELECT DISTINCT node_id, unnest(col_name_list) AS c FROM snapshot WHERE node_id IS NOT NULL),
s AS (SELECT DISTINCT node_id, unnest(col_name_list) AS c FROM stored_snapshot WHERE node_id IS NOT NULL),
tn AS (SELECT DISTINCT node_id FROM snapshot WHERE node_id IS NOT NULL),
sn AS (SELECT DISTINCT node_id FROM stored_snapshot WHERE node_id IS NOT NULL),
n AS (SELECT coalesce(tn.node_id, sn.node_id) AS node_id,
             CASE WHEN tn.node_id IS NOT NULL AND sn.node_id IS NOT NULL THEN 'changed'
                  WHEN tn.node_id IS NOT NULL THEN 'new' ELSE 'dropped' END AS status
      FROM tn FULL JOIN sn ON tn.node_id = sn.node_id),
d AS (SELECT n.node_id, n.status,
             coalesce((SELECT list_sort(list(c)) FROM t WHERE t.node_id = n.node_id AND c IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM s WHERE s.node_id = t.node_id AND s.c = t.c)), []::VARCHAR[]) AS added_columns,
             coalesce((SELECT list_sort(list(c)) FROM s WHERE s.node_id = n.node_id AND c IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM t WHERE t.node_id = s.node_id AND t.c = s.c)), []::VARCHAR[]) AS removed_columns
      FROM n)
SELECT * FROM d WHERE status <> 'changed' OR len(added_columns) > 0 OR len(removed_columns) > 0
),
lost AS (SELECT node_id, status, unnest(removed_columns) AS col_name FROM drift),
e AS (SELECT * FROM events WHERE orig_h IS NOT NULL AND node_id IS NOT NULL AND col_name_list IS NOT NULL)
SELECT lost.node_id, lost.col_name, e.orig_h, lost.status = 'dropped' AS table_dropped, count(*) AS n_events, max(e.ts) AS last_ts
FROM lost JOIN e ON e.node_id = lost.node_id AND (list_contains(e.col_name_list, lost.col_name) OR list_contains(e.col_name_list, '*'))
GROUP BY ALL
