-- The rows of the delivered files that have the join key, in the shape of table film_metadata but all as text.
SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_pos, * EXCLUDE (file_id, record_no)
FROM ${read_metadata_files}
WHERE file_id IN (
    SELECT file_id FROM ${metadata_file_records} WHERE record_no = -1 AND list_contains(fields, 'imdb_id')
)
