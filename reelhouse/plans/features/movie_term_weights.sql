-- The exact-term weights of the catalog.
WITH documents AS (${movie_tokens}),
fitted AS (FROM documents)
FROM (${unit_weights})
