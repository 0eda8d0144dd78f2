-- What the three tables hold after movies, genres and recommendations were published.
WITH movies AS (${transform_movies})
SELECT 'fct_trending_movies' AS table_name, id, title AS label,
       overview, popularity, release_date, extract_date
FROM movies
UNION ALL BY NAME
SELECT 'dict_movie_genres' AS table_name, id, name AS label, extract_date
FROM (${transform_genres})
UNION ALL BY NAME
SELECT 'fct_top_3_recommended_movies' AS table_name, id,
       list(recommended_movie_id ORDER BY recommended_movie_id) AS recommended_ids
FROM (${each_pair_once})
GROUP BY id
