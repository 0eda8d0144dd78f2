-- The genre ids of current movies that have no name.
WITH movie_records AS (${movie_records}),
elements AS (
    SELECT id, generate_subscripts(genre_ids, 1)::INT AS place, unnest(genre_ids) AS genre_id,
           extract_date
    FROM (${latest_movies})
)
SELECT elements.id, place, genre_id,
       CASE WHEN genre_id IS NULL THEN 'null_id'
            WHEN genres.id IS NULL THEN 'unknown'
            ELSE 'null_name' END AS reason,
       elements.extract_date
FROM elements LEFT JOIN (${transform_genres}) AS genres ON genres.id = genre_id
WHERE name IS NULL
