SELECT user_id, min(rated_time) AS first_rated, max(rated_time) AS last_rated FROM ${rating_timestamps} GROUP BY user_id
