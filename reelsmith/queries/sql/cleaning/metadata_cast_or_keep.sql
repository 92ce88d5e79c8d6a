SELECT 'film_metadata' AS source, * FROM ${column_conversions}
UNION ALL
(WITH film_metadata AS (FROM metadata_updates) SELECT 'metadata_updates', * FROM ${column_conversions})
