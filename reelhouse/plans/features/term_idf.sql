-- The vocabulary of the catalog.
SELECT term, count(*) AS n_occurrences, count(DISTINCT id) AS df,
       ln(((SELECT count(*) FROM movie_catalog) + 1) / (count(DISTINCT id) + 1)) AS idf
FROM (SELECT id, unnest(terms) AS term FROM (${movie_tokens}))
GROUP BY term
