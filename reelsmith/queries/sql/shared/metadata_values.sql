-- One row per listed metadata row and convertible value, with what it reads as.
WITH listed AS (
    SELECT
        row_pos,
        CAST(id AS VARCHAR) AS id,
        budget,
        popularity,
        revenue,
        runtime,
        vote_average,
        vote_count,
        release_date
    FROM film_metadata
    WHERE adult = 'False'
),
cells AS (
    SELECT *, trim(text, ' ') AS bare, regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal
    FROM (UNPIVOT listed ON COLUMNS(* EXCLUDE row_pos) INTO NAME column_name VALUE text)
    WHERE text NOT IN ${missing_markers}
)
SELECT
    row_pos,
    column_name,
    text,
    CASE WHEN is_decimal AND isfinite(TRY_CAST(bare AS DOUBLE)) THEN TRY_CAST(bare AS DOUBLE) END AS as_number,
    CASE
        WHEN is_decimal AND TRY_CAST(bare AS DECIMAL(38, 18)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(bare AS DECIMAL(38, 18)) AS BIGINT)
    END AS as_whole,
    CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS as_integer,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare >= '0001' THEN TRY_CAST(bare AS DATE) END AS as_date
FROM cells
