-- The runs of listings in which a movie's description stays the same.
WITH flagged AS (
    SELECT *, struct_pack(title, overview, genre_ids, release_date) AS description,
           description IS DISTINCT FROM
               lag(description) OVER (PARTITION BY id ORDER BY extract_date) AS starts
    FROM (${snapshot_history})
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY extract_date))::INT AS version
    FROM flagged
)
SELECT id, version, min(extract_date) AS valid_from,
       lead(min(extract_date)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       title, overview, genre_ids, release_date, count(*) AS n_listings
FROM numbered
GROUP BY id, version, title, overview, genre_ids, release_date
