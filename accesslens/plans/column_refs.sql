SELECT cmd, col_name_list FROM parsed
