-- The terms of each snapshot that the catalog's vocabulary lacks.
WITH texts AS (
    SELECT extract_date, concat_ws(' ', title, overview) AS text FROM (${snapshot_history})
), uses AS (
    SELECT extract_date, term, df IS NULL AS is_unknown,
           extract_date = min(extract_date) OVER (PARTITION BY term) AS is_debut
    FROM (SELECT extract_date, unnest(terms) AS term FROM (${ascii_terms}))
    LEFT JOIN (${term_idf}) USING (term)
)
SELECT extract_date, n_movies, count(term) AS n_terms, count(*) FILTER (is_unknown) AS n_unknown,
       n_unknown / nullif(n_terms, 0) AS unknown_share,
       count(DISTINCT term) FILTER (is_unknown AND is_debut) AS n_first_seen
FROM (SELECT extract_date, count(*) AS n_movies FROM texts GROUP BY extract_date)
LEFT JOIN uses USING (extract_date)
GROUP BY extract_date, n_movies
