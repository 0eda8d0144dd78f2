-- The exact terms that each hashed recommendation shares.
WITH pairs AS (${recommend_popular_for_all}),
weights AS (${movie_term_weights}),
shared AS (
    SELECT pairs.id, recommended_movie_id, count(*) AS n_shared,
           sum(a.unit_weight * b.unit_weight) AS term_similarity,
           list(a.term ORDER BY round(a.unit_weight * b.unit_weight, 9) DESC, a.term) AS terms
    FROM pairs
    JOIN weights AS a ON a.id = pairs.id
    JOIN weights AS b ON b.id = recommended_movie_id AND b.term = a.term
    GROUP BY pairs.id, recommended_movie_id
)
SELECT id, recommended_movie_id, coalesce(n_shared, 0)::INT AS n_shared,
       coalesce(term_similarity, 0) AS term_similarity, coalesce(terms[:3], []) AS top_terms
FROM pairs LEFT JOIN shared USING (id, recommended_movie_id)
