-- The exact-term weights of the catalog's titles and overviews.
WITH documents AS (${plot_terms}),
fitted AS (FROM documents)
FROM (${unit_weights})
