SELECT
    imdb_id, page.title AS title_page, page.budget AS budget_page,
    row_pos, later.title AS title_update, later.budget AS budget_update
FROM ${clean_infoboxes} AS page
JOIN (WITH film_metadata AS (SELECT * EXCLUDE exported_at FROM metadata_updates) FROM ${clean_metadata}) AS later
USING (imdb_id)
