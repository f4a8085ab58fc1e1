SELECT node_id, col_name FROM catalog_keyed
