-- The top 100 of each snapshot, from ranking all of its listings.
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY extract_date ORDER BY ${known_popularity} DESC NULLS LAST, id) AS place
    FROM (${numbered_listings})
)
SELECT now.extract_date, now.id, now.place, now.title, now.popularity, old.place AS previous_place
FROM placed AS now LEFT JOIN placed AS old ON now.id = old.id AND now.number = old.number + 1
WHERE now.place <= 100
