-- The listings with the position of their date among all snapshot dates.
SELECT *, dense_rank() OVER (ORDER BY extract_date) AS number
FROM (${snapshot_history})
