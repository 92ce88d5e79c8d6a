-- One row per infobox and raw key, with the cell read as a string, as a list and as flat text.
WITH entries AS (
    SELECT record_pos, entry.key, entry.type, entry.value
    FROM ${infobox_objects}, json_each(infobox) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY record_pos, entry.key)
),
cells AS (
    SELECT
        record_pos,
        key,
        value,
        CASE type
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS kind,
        CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS cell_string,
        CASE
            WHEN type = 'VARCHAR' THEN [value ->> '$']
            WHEN type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]')) THEN value ->> '$[*]'
        END AS cell_list
    FROM entries
)
SELECT *, CASE WHEN len(cell_list) = 0 THEN '' ELSE array_to_string(cell_list, ' ') END AS cell_text FROM cells
