WITH today AS (
    SELECT node_id, coalesce(list_sort(list_distinct(list(c) FILTER (WHERE c IS NOT NULL))), []::VARCHAR[]) AS names
    FROM (SELECT node_id, unnest(CASE WHEN len(col_name_list) = 0 THEN [NULL] ELSE col_name_list END) AS c FROM snapshot)
    WHERE node_id IS NOT NULL GROUP BY node_id
),
held AS (
    SELECT node_id, coalesce(list_sort(list_distinct(list(c) FILTER (WHERE c IS NOT NULL))), []::VARCHAR[]) AS names
    FROM (SELECT node_id, unnest(CASE WHEN len(col_name_list) = 0 THEN [NULL] ELSE col_name_list END) AS c FROM stored_snapshot)
    WHERE node_id IS NOT NULL GROUP BY node_id
),
history AS (
    SELECT h.node_id, h.names AS col_name_list, NULL::DATE AS valid_from,
           CASE WHEN t.names = h.names THEN NULL ELSE DATE '2026-11-09' END AS valid_to
    FROM held h LEFT JOIN today t ON t.node_id = h.node_id
    UNION ALL
    SELECT t.node_id, t.names, DATE '2026-11-09', NULL
    FROM today t LEFT JOIN held h ON h.node_id = t.node_id WHERE h.node_id IS NULL OR h.names <> t.names
)
SELECT * FROM history
