SELECT 'rows' AS check_name, count(*) AS n_rows FROM column_catalog
UNION ALL SELECT 'repeated_rows', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM column_catalog GROUP BY host, port, db_name, tab_name, col_name)
UNION ALL SELECT 'null_key_part', count(*) FROM column_catalog
    WHERE host IS NULL OR port IS NULL OR db_name IS NULL OR tab_name IS NULL
UNION ALL SELECT 'null_col_name', count(*) FROM column_catalog WHERE col_name IS NULL
UNION ALL SELECT 'padded_col_name', count(*) FROM column_catalog
    WHERE col_name <> regexp_replace(col_name, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
UNION ALL SELECT 'case_variant', count(*) FROM catalog_keyed c
    WHERE c.col_name IS NOT NULL AND c.node_id IS NOT NULL AND EXISTS (
        SELECT 1 FROM catalog_keyed o
        WHERE o.node_id = c.node_id AND o.col_name IS NOT NULL
          AND lower(o.col_name) = lower(c.col_name) AND o.col_name <> c.col_name)
