-- Each listing's genre names by the dictionary of its date and by the latest one.
WITH listings AS (SELECT *, extract_date AS run_date FROM (${snapshot_history})),
runs AS (SELECT DISTINCT run_date FROM listings),
elements AS (
    SELECT run_date, id, unnest(genre_ids) AS genre_id, generate_subscripts(genre_ids, 1) AS place
    FROM listings
), named AS (
    SELECT run_date, elements.id,
           list(past.name ORDER BY place) FILTER (past.name IS NOT NULL) AS names_then,
           list(today.name ORDER BY place) FILTER (today.name IS NOT NULL) AS names_now,
           count(*) FILTER (past.name IS NULL) AS n_unresolved
    FROM elements
    LEFT JOIN (${genres_as_of}) AS past USING (run_date, genre_id)
    LEFT JOIN (${transform_genres}) AS today ON today.id = genre_id
    GROUP BY run_date, elements.id
)
SELECT extract_date, id, coalesce(names_then, []) AS names_then,
       coalesce(names_now, []) AS names_now, coalesce(n_unresolved, 0)::INT AS n_unresolved
FROM listings LEFT JOIN named USING (run_date, id)
