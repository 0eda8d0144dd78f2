-- The `candidates` that fewer than three others of the same movie beat.
SELECT id, recommended_movie_id,
       (rank() OVER (PARTITION BY id ORDER BY similarity DESC))::INT AS place, similarity
FROM candidates
QUALIFY place <= 3
