-- The catalog as of every snapshot date.
WITH records AS (${movie_records}),
runs AS (SELECT DISTINCT extract_date AS run_date FROM records),
latest AS (
    FROM runs JOIN records ON extract_date <= run_date
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, id
        ORDER BY extract_date DESC, ${known_popularity} DESC NULLS LAST,
                 source_file, entry_no) = 1
), elements AS (
    SELECT run_date, id, unnest(genre_ids) AS genre_id, generate_subscripts(genre_ids, 1) AS place
    FROM latest
), named AS (
    SELECT run_date, id, string_agg(name, ', ' ORDER BY place) AS names
    FROM elements JOIN (${genres_as_of}) USING (run_date, genre_id)
    GROUP BY run_date, id
)
SELECT run_date, id, title, popularity, ${parsed_release_date} AS release_date,
       coalesce(names, '') AS genre_names, extract_date
FROM latest LEFT JOIN named USING (run_date, id)
