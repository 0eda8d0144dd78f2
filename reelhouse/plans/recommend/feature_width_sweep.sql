-- The overlap between hashed and collision-free recommendations at three widths.
WITH exact AS (WITH setting AS (SELECT NULL::INT AS width) FROM (${popular_for_all})),
hashed AS (
    FROM (WITH setting AS (SELECT 512 AS width) FROM setting, (${popular_for_all}))
    UNION ALL
    FROM (WITH setting AS (SELECT 2048 AS width) FROM setting, (${popular_for_all}))
    UNION ALL
    FROM (WITH setting AS (SELECT 8192 AS width) FROM setting, (${popular_for_all}))
), counted AS (
    SELECT width, count(hashed.place) AS n_pairs, (SELECT count(*) FROM exact) AS n_exact,
           count(exact.place) AS n_common
    FROM (VALUES (512), (2048), (8192)) AS widths (width)
    LEFT JOIN hashed USING (width)
    LEFT JOIN exact USING (id, recommended_movie_id)
    GROUP BY width
)
SELECT *, n_common / nullif(n_exact, 0) AS recall
FROM counted
