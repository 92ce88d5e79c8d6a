SELECT * EXCLUDE (title, release_date, languages, companies) FROM ${clean_infoboxes}
