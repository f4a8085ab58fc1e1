SELECT e.ts, e.node_id, e.orig_h, e.orig_p, e.col_name_list,
       (s.node_id IS NOT NULL) AS known_table,
       CASE WHEN s.node_id IS NULL OR e.col_name_list IS NULL THEN NULL
            ELSE list_filter(e.col_name_list, lambda x: x <> '*' AND NOT list_contains(s.col_name_list, x)) END AS unknown_columns
FROM events e LEFT JOIN (SELECT * FROM snapshot WHERE node_id IS NOT NULL) s ON e.node_id = s.node_id
