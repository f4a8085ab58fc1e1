SELECT e.ts, e.node_id, e.orig_h, e.orig_p,
       CASE WHEN s.node_id IS NULL THEN e.col_name_list
            ELSE flatten(list_transform(e.col_name_list, lambda x: CASE WHEN x = '*'
                 THEN list_sort(list_distinct(list_filter(s.col_name_list, lambda y: y IS NOT NULL))) ELSE [x] END)) END AS expanded_list
FROM events e LEFT JOIN snapshot s ON e.node_id = s.node_id
WHERE e.col_name_list IS NOT NULL AND list_contains(e.col_name_list, '*')
