-- For the most popular `movies`, the best three among those with a higher id.
WITH setting AS (SELECT 2048 AS width),
candidates AS (FROM (${pool_similarities}) WHERE in_pool AND id < recommended_movie_id)
SELECT id, recommended_movie_id, similarity
FROM (${best_three_with_ties})
