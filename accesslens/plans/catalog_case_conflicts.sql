SELECT node_id,
       lower(regexp_replace(col_name, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS norm_name,
       list_sort(list(DISTINCT col_name)) AS variants, count(*) AS n_rows
FROM catalog_keyed WHERE node_id IS NOT NULL AND col_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT col_name) >= 2
