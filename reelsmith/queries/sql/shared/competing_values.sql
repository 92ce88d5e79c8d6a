-- One row per matched pair and measure, with the infobox's value x and the metadata's value y.
SELECT
    row_pos,
    imdb_id,
    unnest(['runtime', 'budget', 'revenue']) AS measure,
    unnest([running_time, budget_wiki, box_office]) AS x,
    unnest([runtime, budget_kaggle, revenue]) AS y
FROM ${join_sources}
