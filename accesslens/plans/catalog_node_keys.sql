SELECT host, port, db_name, tab_name, col_name, node_id FROM catalog_keyed
