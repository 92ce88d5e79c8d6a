SELECT
    movie_id,
    max(n_ratings) FILTER (rating = 0.5) AS rating_0_5,
    max(n_ratings) FILTER (rating = 1.0) AS rating_1_0,
    max(n_ratings) FILTER (rating = 1.5) AS rating_1_5,
    max(n_ratings) FILTER (rating = 2.0) AS rating_2_0,
    max(n_ratings) FILTER (rating = 2.5) AS rating_2_5,
    max(n_ratings) FILTER (rating = 3.0) AS rating_3_0,
    max(n_ratings) FILTER (rating = 3.5) AS rating_3_5,
    max(n_ratings) FILTER (rating = 4.0) AS rating_4_0,
    max(n_ratings) FILTER (rating = 4.5) AS rating_4_5,
    max(n_ratings) FILTER (rating = 5.0) AS rating_5_0
FROM ${rating_counts_long}
GROUP BY movie_id
