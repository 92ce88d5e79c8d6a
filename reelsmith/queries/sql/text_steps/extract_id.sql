SELECT record_pos, imdb_link AS text, imdb_id AS result FROM infoboxes LEFT JOIN ${infobox_pages} USING (record_pos)
