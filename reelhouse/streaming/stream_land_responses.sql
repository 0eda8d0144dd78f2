-- The records of each page's latest usable response.
SELECT run_date, page, slot, response_id, id, title, popularity, genre_ids
FROM (${landed_records})
WHERE feed = 'movies'
