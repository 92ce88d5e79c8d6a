SELECT row_pos, companies, production_companies
FROM ${clean_infoboxes} AS page
JOIN ${clean_metadata} AS meta ON page.imdb_id IS NOT DISTINCT FROM meta.imdb_id
