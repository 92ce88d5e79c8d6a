SELECT date_text AS text, count(*) AS n_records, release_date AS result FROM ${parse_release_dates} GROUP BY ALL
