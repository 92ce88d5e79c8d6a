SELECT imdb_id, COLUMNS('^(box_office|budget|release_date|running_time)$') AS "infobox_\1" FROM ${clean_infoboxes}
