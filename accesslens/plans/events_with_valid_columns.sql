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
           CASE WHEN t.names = h.names THEN NULL ELSE DATE '2026-11-05' END AS valid_to
    FROM held h LEFT JOIN today t ON t.node_id = h.node_id
    UNION ALL
    SELECT t.node_id, t.names, DATE '2026-11-05', NULL
    FROM today t LEFT JOIN held h ON h.node_id = t.node_id WHERE h.node_id IS NULL OR h.names <> t.names
),
e AS (SELECT row_number() OVER () AS id, * FROM events),
v AS (SELECT e.id, h.valid_from, h.col_name_list AS names FROM e JOIN history h ON h.node_id = e.node_id
      WHERE e.ts IS NOT NULL AND (h.valid_from IS NULL OR h.valid_from <= CAST(e.ts AS DATE))
        AND (h.valid_to IS NULL OR h.valid_to > CAST(e.ts AS DATE)))
SELECT e.ts, e.node_id, e.orig_h, e.orig_p, e.col_name_list, v.id IS NOT NULL AS has_version, v.valid_from,
       CASE WHEN v.id IS NOT NULL
            THEN list_filter(e.col_name_list, lambda c: c <> '*' AND NOT list_contains(v.names, c)) END AS missing_columns
FROM e LEFT JOIN v ON v.id = e.id
