SELECT record_pos, field, kind, cell_text FROM ${field_cells}
