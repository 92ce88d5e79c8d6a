-- Every release date text, and whether it holds each of the two forms that give the day.
SELECT
    record_pos,
    release_text AS text,
    regexp_matches(
        regexp_replace(lower(text), '[\t-\r\x{85}\pZ]', ' ', 'g'),
        '(january|february|march|april|may|june|july|august|september|october|november|december) [123]\d, \d{4}'
    ) AS month_day_year,
    regexp_matches(text, '\d{4}.[01]\d.[123]\d') AS year_month_day
FROM ${free_texts}
WHERE release_text IS NOT NULL
