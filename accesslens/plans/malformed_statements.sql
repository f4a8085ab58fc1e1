SELECT cmd,
       CASE WHEN cmd IS NULL THEN 'null_cmd'
            WHEN string_split(regexp_replace(cmd, '(FROM )+\z', ''), 'FROM ')[2] IS NULL THEN 'no_target'
            WHEN string_split(regexp_replace(string_split(regexp_replace(cmd, '(FROM )+\z', ''), 'FROM ')[2], '\.+\z', ''), '.')[2] IS NULL THEN 'no_table'
            ELSE 'no_select_list' END AS reason,
       count(*) AS n_rows, count(DISTINCT orig_h) AS n_clients
FROM parsed WHERE malformed GROUP BY ALL
