SELECT field, count(*) AS n_records FROM ${field_cells} GROUP BY field
