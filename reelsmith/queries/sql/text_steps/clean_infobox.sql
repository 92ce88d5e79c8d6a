WITH infoboxes AS ${delivered_infoboxes}
SELECT file_id, item_no, film.* EXCLUDE record_pos FROM ${clean_infoboxes} AS film JOIN infoboxes USING (record_pos)
