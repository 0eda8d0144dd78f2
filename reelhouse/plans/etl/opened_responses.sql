-- The distinct responses of both feeds. `records` is null unless the response is usable.
WITH responses AS (
    SELECT 'movies' AS feed, '$.results' AS path, * FROM movie_pages
    UNION BY NAME
    SELECT 'genres' AS feed, '$.genres' AS path, * FROM genre_pages
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM responses
)
SELECT *, CASE WHEN json_type(document, path) = 'ARRAY'
               THEN json_extract(document, path)::JSON[] END AS records
FROM parsed
