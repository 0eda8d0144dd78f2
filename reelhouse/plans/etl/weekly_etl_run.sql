-- The current state once the landed runs have joined or replaced the archived snapshots.
WITH new_movies AS (
    SELECT *, run_date AS extract_date, '' AS source_file FROM (${land_movie_snapshots})
), new_genres AS (
    SELECT *, run_date AS extract_date, '' AS source_file FROM (${land_genre_snapshots})
), movie_records AS (
    FROM (${movie_records}) ANTI JOIN new_movies USING (extract_date)
    UNION ALL BY NAME
    FROM new_movies
), genre_records AS (
    FROM (${genre_records}) ANTI JOIN new_genres USING (extract_date)
    UNION ALL BY NAME
    FROM new_genres
)
FROM (${current_movies})
