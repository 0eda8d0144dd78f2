-- The distinct mentions of each genre in every four weeks that start on a Monday.
WITH mentions AS (
    SELECT DISTINCT extract_date, id, unnest(genre_ids) AS genre_id
    FROM (${movie_records})
    WHERE id IS NOT NULL AND extract_date IS NOT NULL
), windowed AS (
    SELECT genre_id, date_trunc('week', extract_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM mentions
    WHERE genre_id IS NOT NULL
)
SELECT window_start, window_start + 28 AS window_end, genre_id, name, count(*) AS n_mentions
FROM windowed LEFT JOIN (${transform_genres}) ON id = genre_id
GROUP BY window_start, genre_id, name
