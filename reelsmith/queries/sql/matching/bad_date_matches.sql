SELECT row_pos, record_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM ${join_sources}
WHERE release_date_wiki > '1996-01-01' AND release_date_kaggle < '1965-01-01'
