-- Shared views for the reference SQL (DuckDB): the query log parsed by the
-- statement text rules, its access events, and the catalog rolled up by node.
parsed AS (
    SELECT
        l.*,
        CASE WHEN l.cmd IS NULL OR p.tab_raw IS NULL OR p.items IS NULL THEN NULL ELSE p.db END AS db_name,
        CASE WHEN l.cmd IS NULL OR p.tab_raw IS NULL OR p.items IS NULL THEN NULL
             ELSE regexp_replace(p.tab_raw, ';(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z', '\1') END AS tab_name,
        CASE WHEN l.cmd IS NULL OR p.tab_raw IS NULL OR p.items IS NULL THEN NULL
             WHEN regexp_full_match(p.items, ',+') THEN []::VARCHAR[]
             ELSE string_split_regex(
                 regexp_replace(regexp_replace(p.items, ',+\z', ''), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'),
                 '[\x00-\x20]*,[\x00-\x20]*')
        END AS col_name_list,
        (l.cmd IS NULL OR p.tab_raw IS NULL OR p.items IS NULL) AS malformed,
        CASE WHEN regexp_full_match(l."timestamp", '\d{4}-\d{2}-\d{2}/\d{2}:\d{2}:\d{2}\.\d{1,3}')
             THEN try_strptime(
                 split_part(l."timestamp", '.', 1) || '.' || rpad(split_part(l."timestamp", '.', 2), 3, '0'),
                 '%Y-%m-%d/%H:%M:%S.%g')
        END AS ts
    FROM query_log l,
    LATERAL (
        SELECT
            string_split(regexp_replace(t.target, '\.+\z', ''), '.')[1] AS db,
            string_split(regexp_replace(t.target, '\.+\z', ''), '.')[2] AS tab_raw,
            string_split(regexp_replace(t.head, '(SELECT )+\z', ''), 'SELECT ')[2] AS items
        FROM (
            SELECT
                string_split(regexp_replace(l.cmd, '(FROM )+\z', ''), 'FROM ')[2] AS target,
                string_split(l.cmd, ' FROM')[1] AS head
        ) t
    ) p
),
parsed_keyed AS (
    SELECT *, resp_h || ':::' || CAST(resp_p AS VARCHAR) || ':::' || db_name || ':::' || tab_name AS node_id
    FROM parsed
),
events AS (
    SELECT ts, node_id, orig_h, orig_p, col_name_list FROM parsed_keyed
),
catalog_keyed AS (
    SELECT *, host || ':::' || CAST(port AS VARCHAR) || ':::' || db_name || ':::' || tab_name AS node_id
    FROM column_catalog
),
snapshot AS (
    SELECT node_id,
           coalesce(list_sort(list(col_name) FILTER (WHERE col_name IS NOT NULL)), []::VARCHAR[]) AS col_name_list
    FROM catalog_keyed
    GROUP BY node_id
)
,
stored AS (
    SELECT timezone('UTC', ts) AS ts, node_id, orig_h, orig_p, col_name_list FROM stored_events
)
