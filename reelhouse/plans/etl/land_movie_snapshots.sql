-- The records of each run's raw movie snapshot.
SELECT * EXCLUDE (feed, page, response_id, slot, r, name)
FROM (${landed_records})
WHERE feed = 'movies'
