-- The terms of each catalog movie's title, overview and genres.
WITH texts AS (SELECT id, concat_ws(' ', title, overview, genre_names) AS text FROM movie_catalog)
SELECT id, content, len(tokens)::INT AS n_tokens, terms
FROM (${ascii_terms})
