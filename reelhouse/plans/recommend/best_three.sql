-- For each id in `probes`, the three most similar other ids in `targets`.
WITH scored AS (
    SELECT a.id, b.id AS recommended_movie_id,
           round(sum(a.unit_weight * b.unit_weight), 6) AS similarity
    FROM probes AS a JOIN targets AS b ON a.term = b.term AND a.id <> b.id
    GROUP BY a.id, b.id
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY similarity DESC, recommended_movie_id) AS place
    FROM scored
    WHERE similarity > 0
)
SELECT id, recommended_movie_id, place::INT AS place, similarity
FROM placed
WHERE place <= 3
