SELECT
    CAST(year(release_date_wiki) AS INT) AS year_wiki,
    CAST(year(release_date_kaggle) AS INT) AS year_kaggle,
    count(*) AS n_pairs
FROM ${join_sources}
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY ALL
