-- The archive without those records of old files that aren't their movie's best.
WITH movie_records AS (
    SELECT *, coalesce(extract_date < max(extract_date) OVER () - 90, false) AS expired
    FROM (${movie_records})
), kept AS (
    FROM movie_records WHERE NOT expired
    UNION ALL
    FROM (${latest_movies}) WHERE expired
)
SELECT source_file, entry_no, extract_date, id, title, popularity, expired FROM kept
