SELECT row_pos, imdb_id, release_date_wiki, release_date_kaggle
FROM ${join_sources} ANTI JOIN ${bad_date_matches} USING (row_pos)
