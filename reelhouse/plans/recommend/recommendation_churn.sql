-- The recommendations before and after the catalog is merged.
WITH merged AS (${upsert_catalog}),
earlier AS (WITH movies AS (FROM movie_catalog) FROM (${both_directions})),
later AS (WITH movies AS (FROM merged) FROM (${both_directions})),
stayed AS (
    FROM (WITH movies AS (FROM movie_catalog) FROM (${most_popular}))
    INTERSECT
    FROM (WITH movies AS (FROM merged) FROM (${most_popular}))
)
SELECT id, recommended_movie_id,
       CASE WHEN earlier.place IS NULL THEN 'added'
            WHEN later.place IS NULL THEN 'dropped'
            ELSE 'kept' END AS status,
       earlier.similarity AS old_similarity, later.similarity AS new_similarity,
       id IN (FROM stayed) AND recommended_movie_id IN (FROM stayed) AS both_chosen
FROM earlier FULL JOIN later USING (id, recommended_movie_id)
