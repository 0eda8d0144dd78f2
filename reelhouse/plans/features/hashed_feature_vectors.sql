-- The entries of each movie's hashed TF-IDF vector.
WITH movies AS (FROM movie_catalog),
setting AS (SELECT 2048 AS width),
documents AS (${bucketed_terms}),
fitted AS (FROM documents)
SELECT id, term::INT AS bucket, tf, weight,
       sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS norm
FROM (${unit_weights})
