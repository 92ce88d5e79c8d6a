SELECT * EXCLUDE pair FROM ${catalog_rows}
