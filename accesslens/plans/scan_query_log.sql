SELECT "timestamp", orig_h, orig_p, resp_h, resp_p, cmd FROM query_log
