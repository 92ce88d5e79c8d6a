WITH scores AS (SELECT rating FROM ratings WHERE isfinite(rating)),
span AS (
    SELECT if(min(rating) = max(rating), 0.5, 0) AS margin, min(rating) - margin AS lo, max(rating) + margin AS hi
    FROM scores
    HAVING count(*) > 0
),
bins AS (
    SELECT
        CAST(bin_no AS INT) AS bin_no,
        lo + bin_no * (hi - lo) / 10 AS bin_low,
        if(bin_no = 9, hi, lo + (bin_no + 1) * (hi - lo) / 10) AS bin_high
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM span)
)
SELECT *, (SELECT count(*) FROM scores WHERE rating >= bin_low AND (rating < bin_high OR bin_no = 9)) AS n_ratings
FROM bins
