SELECT ts, node_id, orig_h, orig_p, CAST(generate_subscripts(col_name_list, 1) - 1 AS INTEGER) AS position,
       unnest(col_name_list) AS col_name
FROM events WHERE col_name_list IS NOT NULL
