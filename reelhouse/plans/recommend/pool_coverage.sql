-- How well the catalog is served by its `pool_size` most popular movies.
WITH movies AS (FROM movie_catalog),
setting AS (SELECT 2048 AS width),
pool AS (
    SELECT id FROM movies, choice
    QUALIFY row_number() OVER (ORDER BY ${known_popularity} DESC NULLS LAST, id) <= pool_size
), candidates AS (${similarities_to_pool}),
picks AS (${best_three_with_ties})
SELECT (FROM choice) AS pool_size, count(*) AS n_served,
       (SELECT count(DISTINCT recommended_movie_id) FROM picks) AS n_recommended,
       avg(best) AS mean_best_similarity
FROM (SELECT max(similarity)::DOUBLE AS best FROM picks GROUP BY id)
