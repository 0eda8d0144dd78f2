-- The records of each run's raw genre snapshot.
SELECT run_date, entry_no, id, name
FROM (${landed_records})
WHERE feed = 'genres'
