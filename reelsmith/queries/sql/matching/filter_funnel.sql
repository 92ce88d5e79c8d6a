WITH pages AS ${infobox_pages}, catalog AS ${catalog_rows}
SELECT 'infobox_raw' AS stage, count(*) AS n_rows FROM infoboxes
UNION ALL SELECT 'infobox_linked', count(*) FROM pages WHERE has_director AND has_link
UNION ALL SELECT 'infobox_films', count(*) FROM pages WHERE has_director AND has_link AND NOT has_episodes
UNION ALL SELECT 'infobox_kept', count(*) FROM ${select_film_records}
UNION ALL SELECT 'metadata_raw', count(*) FROM film_metadata
UNION ALL SELECT 'metadata_kept', count(*) FROM film_metadata WHERE adult = 'False'
UNION ALL SELECT 'matched', count(*) FROM catalog
UNION ALL SELECT 'screened', count(*) FROM catalog WHERE NOT pair.is_bad
UNION ALL SELECT 'ratings_raw', count(*) FROM ratings
