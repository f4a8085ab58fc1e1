SELECT host, port, db_name, tab_name, col_name FROM column_catalog
