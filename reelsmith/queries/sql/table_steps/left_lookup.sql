SELECT row_pos, id, vote_count, nullif((SELECT count(*) FROM ratings WHERE movie_id = id), 0) AS n_ratings
FROM ${clean_metadata}
