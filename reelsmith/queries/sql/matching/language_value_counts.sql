WITH pairs AS (SELECT row_pos, record_pos FROM ${join_sources}),
languages AS (
    SELECT 'infobox' AS source, kind, cell_list AS languages
    FROM pairs LEFT JOIN (FROM ${infobox_cells} WHERE key = 'Language') USING (record_pos)
    UNION ALL
    SELECT 'metadata', 'string', CASE WHEN original_language IS NOT NULL THEN [original_language] END
    FROM pairs JOIN ${clean_metadata} USING (row_pos)
)
SELECT source, if(languages IS NULL, 'missing', kind) AS kind, languages, count(*) AS n_pairs
FROM languages GROUP BY ALL
