-- The current state of the raw archive.
WITH movie_records AS (${movie_records}),
genre_records AS (${genre_records})
FROM (${current_movies})
