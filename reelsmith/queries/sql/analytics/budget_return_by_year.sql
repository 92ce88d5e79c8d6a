SELECT
    CAST(year(release_date) AS INT) AS release_year,
    CAST(length(printf('%.0f', budget)) AS INT) AS budget_digits,
    count(*) AS n_films,
    sum(budget) AS total_budget,
    sum(revenue) AS total_revenue,
    count(*) FILTER (revenue > budget) AS n_profitable,
    median(revenue / budget) AS median_return
FROM (SELECT release_date, round(budget) AS budget, round(revenue) AS revenue FROM ${catalog_films})
WHERE budget > 0 AND revenue > 0 AND release_date IS NOT NULL
GROUP BY ALL
