WITH b AS (
    SELECT *, regexp_replace(regexp_replace(cmd, '^[\x00-\x20]+', ''), '^/\*(?s:.*?)\*/[\x00-\x20]*', '') AS body
    FROM parsed_keyed WHERE node_id IS NOT NULL
),
c AS (
    SELECT node_id AS source_id, orig_h, ts, col_name_list, resp_h || ':::' || resp_p || ':::' || regexp_replace(
               regexp_extract(body, '^(?i:insert)[\x00-\x20]+(?i:into)[\x00-\x20]*([^\x00-\x20(]*)', 1), '\.', ':::') AS target_id
    FROM b WHERE regexp_matches(body, '^(?i:insert)[\x00-\x20]+(?i:into)([\x00-\x20(]|$)')
)
SELECT source_id, target_id, col_name, count(*) AS n_statements, count(DISTINCT orig_h) AS n_clients, max(ts) AS last_ts
FROM (SELECT source_id, target_id, orig_h, ts, unnest(list_distinct(col_name_list)) AS col_name FROM c)
GROUP BY source_id, target_id, col_name
