-- The field cells of the one record that stands for each film.
FROM ${field_cells} SEMI JOIN ${select_film_records} USING (record_pos)
