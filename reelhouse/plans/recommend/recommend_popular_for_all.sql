-- Popular recommendations for every movie.
WITH setting AS (SELECT 2048 AS width)
FROM (${popular_for_all})
