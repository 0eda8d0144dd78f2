-- The distinct records of the raw genre snapshots.
WITH archive AS (FROM genre_snapshots)
FROM (${dated_records})
