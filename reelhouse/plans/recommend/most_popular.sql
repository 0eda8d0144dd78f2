-- The ids of the 2500 most popular `movies`.
SELECT id FROM movies ORDER BY ${known_popularity} DESC NULLS LAST, id LIMIT 2500
