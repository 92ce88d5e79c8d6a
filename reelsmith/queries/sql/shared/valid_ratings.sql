-- The scored ratings with a plausible time.
FROM ${scored_ratings} WHERE rated_at BETWEEN 1 AND 9223372036
