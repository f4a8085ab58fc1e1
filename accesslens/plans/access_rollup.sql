SELECT CAST(CASE grouping(resp_h, resp_p, db_name, tab_name)
                WHEN 0 THEN 4 WHEN 1 THEN 3 WHEN 3 THEN 2 ELSE 1 END AS INTEGER) AS level,
       resp_h, resp_p, db_name, tab_name, count(*) AS n_statements
FROM parsed
GROUP BY GROUPING SETS ((resp_h, resp_p, db_name, tab_name), (resp_h, resp_p, db_name), (resp_h, resp_p), ())
