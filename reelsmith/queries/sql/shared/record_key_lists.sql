-- Each infobox's sorted keys, raw and with synonyms merged; null for text that is no object.
WITH lists AS (
    SELECT
        record_pos,
        list_sort(list_distinct(list(key))) AS raw_keys,
        list_sort(list_distinct(list(field))) AS merged_keys,
        list_sort(list(key) FILTER (key IN ${alternate_title_keys})) AS folded_keys,
        list_sort(list_distinct(list(CASE WHEN key NOT IN ${alternate_title_keys} THEN key END))) AS other_keys
    FROM ${infobox_objects} LEFT JOIN ${ranked_cells} USING (record_pos)
    GROUP BY record_pos
)
SELECT * EXCLUDE infobox FROM infoboxes LEFT JOIN lists USING (record_pos)
