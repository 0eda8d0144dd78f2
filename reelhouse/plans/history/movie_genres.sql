-- Each catalog movie with each of its distinct genres.
SELECT DISTINCT id, genre
FROM (SELECT id, unnest(string_split(genre_names, ', ')) AS genre FROM movie_catalog)
WHERE genre <> ''
