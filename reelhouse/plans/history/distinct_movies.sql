-- The exact number of different movies per month and genre.
WITH tagged AS (
    SELECT id, extract_date, unnest(list_append(coalesce(genre_ids::VARCHAR[], []), 'all')) AS genre
    FROM (${movie_records})
    WHERE id IS NOT NULL AND extract_date IS NOT NULL
)
SELECT month, genre, count(DISTINCT id) AS n_movies
FROM (SELECT *, unnest([strftime(extract_date, '%Y-%m'), 'all']) AS month FROM tagged)
WHERE genre IS NOT NULL
GROUP BY month, genre
