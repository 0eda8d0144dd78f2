-- The terms of each catalog movie's title and overview.
WITH texts AS (SELECT id, concat_ws(' ', title, overview) AS text FROM movie_catalog)
SELECT id, terms
FROM (${ascii_terms})
