-- The runs of consecutive snapshots that list a movie.
WITH spells AS (
    SELECT *, ${known_popularity} AS rated,
           number - row_number() OVER (PARTITION BY id ORDER BY number) AS spell,
           number = max(number) OVER () AS is_latest
    FROM (${numbered_listings})
)
SELECT id, min(extract_date) AS first_date, max(extract_date) AS last_date,
       count(*)::INT AS n_snapshots, max(rated) AS peak_popularity,
       first(extract_date ORDER BY rated DESC, extract_date) FILTER (rated IS NOT NULL) AS peak_date,
       bool_or(is_latest) AS ongoing
FROM spells
GROUP BY id, spell
