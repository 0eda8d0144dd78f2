-- The best three of all other usable vectors, ties kept.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), candidates AS (
    SELECT a.vec_id AS id, b.vec_id AS recommended_movie_id,
           round(list_cosine_similarity(a.vector, b.vector), 6) AS similarity
    FROM usable AS a JOIN usable AS b ON a.vec_id <> b.vec_id
    WHERE similarity > 0
)
SELECT id AS vec_id, recommended_movie_id AS neighbour_id, place, similarity
FROM (${best_three_with_ties})
