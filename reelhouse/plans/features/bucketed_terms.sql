-- The spaced terms of `movies` as buckets, for the one `width` in `setting`; null hashes nothing.
WITH spaced AS (${spaced_terms}),
uses AS (SELECT id, unnest(terms) AS term FROM spaced),
bucketed AS (
    SELECT id, list(coalesce((hash % width)::VARCHAR, term)) AS terms
    FROM uses JOIN (${term_hashes}) USING (term), setting
    GROUP BY id
)
SELECT id, coalesce(bucketed.terms, []) AS terms
FROM spaced LEFT JOIN bucketed USING (id)
