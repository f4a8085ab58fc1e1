WITH pattern AS (
    SELECT name, '(^|[^\p{L}\p{Nd}_])(?i:' || name || ')([^\p{L}\p{Nd}_]|$)' AS p
    FROM (SELECT unnest(['address', 'birthday', 'email', 'gender', 'phone_number']) AS name)
),
e AS (SELECT row_number() OVER () AS id, * FROM events
      WHERE orig_h IS NOT NULL AND node_id IS NOT NULL AND col_name_list IS NOT NULL),
read AS (SELECT id, unnest(col_name_list) AS c FROM e),
listed AS (SELECT node_id, unnest(col_name_list) AS c FROM snapshot),
named AS (SELECT c, name FROM (SELECT c FROM read UNION SELECT c FROM listed), pattern WHERE regexp_matches(c, p)),
r AS (SELECT id, name FROM read JOIN named USING (c)
      UNION
      SELECT e.id, name FROM e JOIN listed USING (node_id) JOIN named USING (c) WHERE list_contains(e.col_name_list, '*'))
SELECT orig_h, node_id, list_sort(list_distinct(list(name))) AS personal_names, count(DISTINCT id) AS n_events,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e JOIN r USING (id) GROUP BY orig_h, node_id
