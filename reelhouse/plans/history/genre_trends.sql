-- Each genre's listings per snapshot.
WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS n_listed FROM (${numbered_listings})
), counted AS (
    SELECT number, extract_date, genre_id, count(*) AS n_movies, count(*) / n_listed AS share,
           avg(${known_popularity}) AS mean_popularity,
           median(${known_popularity}) AS median_popularity
    FROM (SELECT *, unnest(list_distinct(genre_ids)) AS genre_id FROM listings)
    GROUP BY number, extract_date, genre_id, n_listed
)
SELECT now.extract_date, now.genre_id, name, now.n_movies, now.share, now.mean_popularity,
       now.median_popularity,
       CASE WHEN now.number > 1 THEN now.n_movies - coalesce(old.n_movies, 0) END AS n_change
FROM counted AS now
LEFT JOIN counted AS old ON now.genre_id = old.genre_id AND now.number = old.number + 1
LEFT JOIN (${transform_genres}) AS genres ON genres.id = now.genre_id
