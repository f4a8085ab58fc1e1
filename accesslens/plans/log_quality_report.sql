SELECT 'rows' AS check_name, count(*) AS n_rows FROM query_log
UNION ALL SELECT 'repeated_rows', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM query_log GROUP BY "timestamp", orig_h, orig_p, resp_h, resp_p, cmd)
UNION ALL SELECT 'null_timestamp', count(*) FROM query_log WHERE "timestamp" IS NULL
UNION ALL SELECT 'bad_timestamp', count(*) FROM parsed WHERE "timestamp" IS NOT NULL AND ts IS NULL
UNION ALL SELECT 'malformed_cmd', count(*) FROM parsed WHERE malformed
UNION ALL SELECT 'null_server', count(*) FROM query_log WHERE resp_h IS NULL OR resp_p IS NULL
UNION ALL SELECT 'null_client', count(*) FROM query_log WHERE orig_h IS NULL OR orig_p IS NULL
