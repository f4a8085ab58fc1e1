WITH cat AS (SELECT DISTINCT node_id, unnest(col_name_list) AS col_name FROM snapshot WHERE node_id IS NOT NULL),
r AS (SELECT DISTINCT node_id, orig_h, unnest(col_name_list) AS col_name FROM events
      WHERE node_id IS NOT NULL AND col_name_list IS NOT NULL AND orig_h IS NOT NULL),
m AS (SELECT cat.node_id, cat.col_name,
             list_sort(list(DISTINCT r.orig_h) FILTER (WHERE r.orig_h IS NOT NULL)) AS readers
      FROM cat LEFT JOIN r ON r.node_id = cat.node_id AND (r.col_name = cat.col_name OR r.col_name = '*')
      WHERE cat.col_name IS NOT NULL GROUP BY cat.node_id, cat.col_name)
SELECT node_id, col_name, coalesce(readers, []::VARCHAR[]) AS readers, CAST(len(coalesce(readers, [])) AS BIGINT) AS n_readers FROM m
