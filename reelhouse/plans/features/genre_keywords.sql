-- The ten terms of highest summed unit weight in each genre.
WITH scores AS (
    SELECT genre, term, round(sum(unit_weight), 6) AS score, count(*) AS n_movies
    FROM (${plot_weights}) JOIN (${movie_genres}) USING (id)
    GROUP BY genre, term
)
SELECT genre, term, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, term))::INT AS place,
       score, n_movies
FROM scores
WHERE score > 0
QUALIFY place <= 10
