SELECT cmd, db_name, tab_name FROM parsed
