SELECT
    row_pos,
    budget AS text,
    CASE WHEN text = 'NaN' OR text = 'nan' OR text NOT IN ${missing_markers} THEN TRY_CAST(text AS DOUBLE) END AS result
FROM metadata_updates
WHERE text IS NULL
    OR text IN ${missing_markers}
    OR regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(text AS DOUBLE))
