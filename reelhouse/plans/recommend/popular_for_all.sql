-- For all catalog movies, the best three of the most popular, at the width in `setting`.
WITH movies AS (FROM movie_catalog),
candidates AS (${pool_similarities})
FROM (${best_three_with_ties})
