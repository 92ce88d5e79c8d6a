SELECT pair.row_pos, runtime FROM ${catalog_rows}
