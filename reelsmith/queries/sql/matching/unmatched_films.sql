WITH pairs AS ${join_sources}
SELECT
    'infobox' AS source, record_pos AS source_pos, imdb_id, title,
    if(imdb_id IN (SELECT imdb_id FROM film_metadata), 'partner_filtered', 'no_partner') AS reason
FROM ${select_film_records} ANTI JOIN pairs USING (record_pos)
UNION ALL
SELECT 'metadata', row_pos, imdb_id, title, 'no_partner' FROM ${clean_metadata} ANTI JOIN pairs USING (row_pos)
