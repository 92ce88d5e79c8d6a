SELECT
    'Release date' AS field,
    unnest(['month_day_year', 'year_month_day']) AS format_name,
    count(*) AS n_values,
    unnest([count(*) FILTER (month_day_year), count(*) FILTER (year_month_day)]) AS n_matched
FROM ${full_date_forms}
