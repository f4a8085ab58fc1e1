SELECT "timestamp", orig_h, orig_p, resp_h, resp_p, db_name, tab_name, col_name_list FROM parsed
