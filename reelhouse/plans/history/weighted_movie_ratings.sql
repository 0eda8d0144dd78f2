-- Each rated movie's rating, drawn towards the mean by as many votes as the median movie has.
WITH rated AS (
    SELECT id, vote_average, vote_count::DOUBLE AS votes
    FROM movie_catalog WHERE vote_count > 0 AND vote_average BETWEEN 0 AND 10
), weighted AS (
    SELECT id, round((votes * vote_average + usual * mean) / (votes + usual), 6) AS weighted_rating
    FROM rated, (SELECT avg(vote_average) AS mean, median(votes) AS usual FROM rated)
), placed AS (
    SELECT *, rank() OVER (ORDER BY weighted_rating DESC) AS place FROM weighted
)
SELECT id, title, vote_average, vote_count, weighted_rating, place
FROM movie_catalog LEFT JOIN placed USING (id)
