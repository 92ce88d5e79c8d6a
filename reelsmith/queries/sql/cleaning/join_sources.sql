SELECT
    row_pos, record_pos, page.imdb_id, id, page.title AS title_wiki, meta.title AS title_kaggle,
    running_time, runtime, page.budget AS budget_wiki, meta.budget AS budget_kaggle, box_office, revenue,
    page.release_date AS release_date_wiki, meta.release_date AS release_date_kaggle, video
FROM ${clean_infoboxes} AS page
JOIN ${clean_metadata} AS meta ON page.imdb_id IS NOT DISTINCT FROM meta.imdb_id
