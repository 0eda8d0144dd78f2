-- The published recommendations, each pair seen from both sides.
WITH movies AS (FROM movie_catalog)
FROM (${both_directions})
