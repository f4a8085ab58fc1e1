SELECT "timestamp", orig_h, orig_p, resp_h, resp_p, cmd,
       CASE WHEN malformed THEN 'malformed_cmd' WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'missing_server' END AS reason
FROM parsed_keyed
WHERE ts IS NULL OR node_id IS NULL OR col_name_list IS NULL
