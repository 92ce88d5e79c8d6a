WITH records AS ${metadata_file_records},
cells AS (
    SELECT file_id, data.record_no, unnest(header.fields) AS name, unnest(data.fields) AS text
    FROM records AS data JOIN records AS header USING (file_id)
    WHERE header.record_no = -1 AND data.record_no >= 0
)
PIVOT (SELECT * REPLACE (CASE WHEN text NOT IN ${missing_markers} THEN text END AS text) FROM cells)
ON name IN (
    'adult', 'belongs_to_collection', 'budget', 'genres', 'id', 'imdb_id', 'original_language',
    'original_title', 'overview', 'popularity', 'production_companies', 'production_countries',
    'release_date', 'revenue', 'runtime', 'spoken_languages', 'tagline', 'title', 'video',
    'vote_average', 'vote_count'
)
USING max(text)
GROUP BY file_id, record_no
