-- The pairs of genres that share a movie.
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY genre) AS n FROM (${movie_genres}))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / sqrt(a.n * b.n) AS similarity
FROM tagged AS a JOIN tagged AS b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.n, b.n
