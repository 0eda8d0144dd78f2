-- The positive cosines between all `movies` and those in `pool`, at the width in `setting`.
WITH documents AS (${bucketed_terms}),
fitted AS (FROM documents SEMI JOIN pool USING (id)),
weights AS (SELECT *, id IN (FROM pool) AS in_pool FROM (${unit_weights}))
SELECT a.id, b.id AS recommended_movie_id, a.in_pool,
       sum(a.unit_weight * b.unit_weight)::FLOAT AS similarity
FROM weights AS a JOIN weights AS b ON a.term = b.term AND a.id <> b.id
WHERE b.in_pool
GROUP BY a.id, b.id, a.in_pool
HAVING similarity > 0
