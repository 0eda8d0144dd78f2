-- For the most popular `movies`, the best three among all the others of them.
WITH setting AS (SELECT 2048 AS width),
candidates AS (FROM (${pool_similarities}) WHERE in_pool)
FROM (${best_three_with_ties})
