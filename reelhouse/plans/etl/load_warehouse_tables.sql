-- What the two warehouse tables hold after a full refresh.
SELECT 'fct_trending_movies' AS table_name, id, title AS label, extract_date
FROM (${transform_movies})
UNION ALL
SELECT 'dict_movie_genres', id, name, extract_date
FROM (${transform_genres})
