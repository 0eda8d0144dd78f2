-- Each movie's dated records in summary.
SELECT id, min(extract_date) AS first_date, max(extract_date) AS last_date,
       count(DISTINCT extract_date)::INT AS n_snapshots, count(*) AS n_records,
       max(rated) AS peak_popularity,
       first(extract_date ORDER BY rated DESC, extract_date) FILTER (rated IS NOT NULL) AS peak_date
FROM (SELECT *, ${known_popularity} AS rated FROM (${movie_records}))
WHERE id IS NOT NULL AND extract_date IS NOT NULL
GROUP BY id
