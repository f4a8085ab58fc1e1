SELECT cmd, db_name, tab_name, col_name_list, malformed FROM parsed
