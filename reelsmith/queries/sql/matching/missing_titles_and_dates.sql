SELECT row_pos, column_name, record_pos, imdb_id
FROM (
    SELECT
        *,
        unnest(['title_wiki', 'title_kaggle', 'release_date_wiki', 'release_date_kaggle']) AS column_name,
        unnest([
            title_wiki, title_kaggle, CAST(release_date_wiki AS VARCHAR), CAST(release_date_kaggle AS VARCHAR)
        ]) AS text
    FROM ${join_sources}
)
WHERE coalesce(text, '') = ''
