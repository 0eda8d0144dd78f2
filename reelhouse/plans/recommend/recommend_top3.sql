-- The published recommendations, each pair seen from its lower id.
WITH movies AS (FROM movie_catalog)
FROM (${each_pair_once})
