-- The catalog rows for `movie_records` and `genre_records`.
WITH latest AS (${latest_movies}),
genres AS (${latest_genres}),
elements AS (
    SELECT id, unnest(genre_ids) AS genre_id, generate_subscripts(genre_ids, 1) AS place FROM latest
), named AS (
    SELECT elements.id, string_agg(name, ', ' ORDER BY place) AS names
    FROM elements JOIN genres ON genres.id = genre_id
    GROUP BY elements.id
)
SELECT id, title, original_title, original_language, overview, popularity, vote_average, vote_count,
       ${parsed_release_date} AS release_date,
       video, coalesce(names, '') AS genre_names, extract_date
FROM latest LEFT JOIN named USING (id)
