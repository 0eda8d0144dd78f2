-- The catalog with the archive's rows merged in, except where it has a later one.
SELECT * EXCLUDE (inherited)
FROM (
    SELECT *, false AS inherited FROM (${transform_movies})
    UNION ALL BY NAME
    SELECT *, true AS inherited FROM movie_catalog
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_date DESC NULLS LAST, inherited) = 1
