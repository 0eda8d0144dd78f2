-- The exact-term weights of `movies` under the catalog's counts.
WITH texts AS (SELECT id, concat_ws(' ', title, overview, genre_names) AS text FROM movies),
documents AS (${ascii_terms}),
fitted AS (${movie_tokens})
FROM (${unit_weights})
