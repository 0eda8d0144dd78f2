-- The terms that share each bucket.
WITH uses AS (SELECT id, unnest(terms) AS term FROM (${movie_tokens})),
bucketed AS (
    SELECT id, term, (hash % 2048)::INT AS bucket, count(*) OVER (PARTITION BY term) AS n
    FROM uses JOIN (${term_hashes}) USING (term)
)
SELECT bucket, count(DISTINCT term) AS n_terms, count(*) AS n_occurrences,
       count(DISTINCT id) AS n_movies, first(term ORDER BY n DESC, term) AS top_term,
       max(n) / count(*) AS top_share
FROM bucketed
GROUP BY bucket
