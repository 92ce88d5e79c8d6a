WITH cells AS (
    SELECT
        record_pos,
        max(cell_string) FILTER (field = 'imdb_link') AS imdb_link,
        map(list(field ORDER BY field), list(cell_list ORDER BY field)) AS lists
    FROM ${field_cells}
    GROUP BY record_pos
)
SELECT
    record_pos, imdb_id, url, title, imdb_link, box_office, budget, release_date, running_time,
    lists['Language'] AS languages,
    lists['Production company(s)'] AS companies,
    lists['Country'] AS country,
    lists['Distributor'] AS distributor,
    lists['Producer(s)'] AS producers,
    lists['Director'] AS director,
    lists['Starring'] AS starring,
    lists['Cinematography'] AS cinematography,
    lists['Editor(s)'] AS editors,
    lists['Writer(s)'] AS writers,
    lists['Composer(s)'] AS composers,
    lists['Based on'] AS based_on
FROM ${select_film_records}
JOIN cells USING (record_pos)
JOIN ${parse_money_fields} USING (record_pos)
JOIN ${parse_release_dates} USING (record_pos)
JOIN ${parse_running_times} USING (record_pos)
