SELECT node_id, col_name_list FROM snapshot
