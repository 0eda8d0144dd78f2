-- The cumulative genre dictionary.
WITH genre_records AS (${genre_records})
FROM (${latest_genres})
