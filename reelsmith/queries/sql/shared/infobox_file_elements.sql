-- Every element of every file that is one JSON array.
SELECT
    file_id,
    CAST(element.key AS BIGINT) AS item_no,
    element.type = 'OBJECT' AS is_object,
    CAST(element.value AS VARCHAR) AS infobox
FROM
    (FROM infobox_files WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'ARRAY' END),
    json_each(file_text) AS element
