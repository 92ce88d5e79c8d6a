-- Each infobox's identity, and which of the keys that make a film it has.
SELECT
    record_pos,
    bool_or(key IN ('Director', 'Directed by')) AS has_director,
    bool_or(key = 'imdb_link') AS has_link,
    bool_or(key = 'No. of episodes') AS has_episodes,
    max(cell_string) FILTER (key = 'url') AS url,
    max(cell_string) FILTER (key = 'title') AS title,
    max(cell_string) FILTER (key = 'imdb_link') AS imdb_link,
    nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id
FROM ${infobox_cells}
GROUP BY record_pos
