-- Words of each statement in order, comments and quoted text left out; '(' stands for any punctuation.
WITH w AS (
    SELECT row_number() OVER () AS id, orig_h, resp_h, resp_p, ts,
           list_filter(string_split_regex(regexp_replace(
               regexp_replace(cmd, '/\*(?s:.*?)\*/|''[^'']*''', ' ', 'g'), '[(),;]', ' ( ', 'g'), '[\x00-\x20]+'), lambda x: x <> '') AS t
    FROM parsed WHERE cmd IS NOT NULL
),
k AS (
    SELECT w.*, i, lower(t[i]) AS word, lower(coalesce(t[i - 1], '')) AS before, t[i + 1] AS next
    FROM w, LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
),
d AS (
    SELECT DISTINCT id, orig_h, resp_h, resp_p, ts, next AS table_name,
           CASE WHEN i = 1 AND word = 'update' THEN 'update'
                WHEN i = 2 AND before = 'insert' AND word = 'into' THEN 'insert'
                WHEN i = 2 AND before = 'delete' AND word = 'from' THEN 'delete'
                ELSE 'read' END AS action
    FROM k
    WHERE next IS NOT NULL AND next <> '('
      AND (word IN ('from', 'join') OR (i = 1 AND word = 'update') OR (i = 2 AND before = 'insert' AND word = 'into'))
)
SELECT resp_h, resp_p, table_name, action, count(*) AS n_statements, count(DISTINCT orig_h) AS n_clients,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY resp_h, resp_p, table_name, action
