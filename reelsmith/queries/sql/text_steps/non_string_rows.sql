SELECT record_pos, kind FROM ${field_cells} WHERE field = 'Director' AND kind NOT IN ('string', 'null')
