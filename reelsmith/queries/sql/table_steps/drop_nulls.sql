SELECT record_pos, imdb_id, box_office FROM ${clean_infoboxes} WHERE box_office IS NOT NULL
