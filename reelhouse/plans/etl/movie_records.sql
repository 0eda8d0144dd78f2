-- The distinct records of the raw movie snapshots.
WITH archive AS (FROM movie_snapshots)
FROM (${dated_records})
