-- The faults of each snapshot's records.
WITH faults AS (
    SELECT coalesce(extract_date::VARCHAR, 'undated') AS snapshot,
           id IS NULL AS no_id,
           regexp_full_match(coalesce(title, ''), '[\t-\r ]*') AS no_title,
           regexp_full_match(coalesce(overview, ''), '[\t-\r ]*') AS no_overview,
           ${known_popularity} IS NULL AS no_popularity,
           coalesce(list_count(genre_ids), 0) = 0 AS no_genres,
           coalesce(release_date, '') = '' AS no_date,
           ${parsed_release_date} IS NULL AS unreadable_date
    FROM (${movie_records})
)
SELECT snapshot, count(*) AS n_records,
       count(*) FILTER (no_id) AS n_no_id,
       count(*) FILTER (no_title) AS n_no_title,
       count(*) FILTER (no_overview) AS n_no_overview,
       count(*) FILTER (no_popularity) AS n_no_popularity,
       count(*) FILTER (no_genres) AS n_no_genres,
       count(*) FILTER (no_date) AS n_no_release_date,
       count(*) FILTER (unreadable_date AND NOT no_date) AS n_bad_release_date,
       count(*) FILTER (NOT (no_id OR no_title OR no_overview OR no_popularity OR no_genres
                             OR unreadable_date)) AS n_complete
FROM faults
GROUP BY snapshot
