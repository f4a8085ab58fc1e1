SELECT node_id, col_name, count(*) AS n_events, count(DISTINCT orig_h) AS n_clients,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT node_id, orig_h, ts, unnest(list_distinct(col_name_list)) AS col_name FROM events
      WHERE node_id IS NOT NULL AND col_name_list IS NOT NULL)
GROUP BY ALL
