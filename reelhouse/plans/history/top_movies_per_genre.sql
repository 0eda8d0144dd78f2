-- The top three of each genre and release year, ties kept.
SELECT genre, year(release_date)::INT AS release_year, id,
       (rank() OVER (PARTITION BY genre, release_year ORDER BY popularity DESC))::INT AS place,
       title, popularity
FROM movie_catalog JOIN (${movie_genres}) USING (id)
WHERE release_date IS NOT NULL AND NOT isnan(popularity)
QUALIFY place <= 3
