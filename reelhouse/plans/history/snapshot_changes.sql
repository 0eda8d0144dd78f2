-- Each snapshot compared with the one before it.
WITH listings AS (${numbered_listings}),
compared AS (
    SELECT coalesce(now.number, old.number + 1) AS number, coalesce(now.id, old.id) AS id,
           now.id IS NOT NULL AS is_listed, old.id IS NOT NULL AS was_listed,
           list_filter([
               CASE WHEN now.title IS DISTINCT FROM old.title THEN 'title' END,
               CASE WHEN now.overview IS DISTINCT FROM old.overview THEN 'overview' END,
               CASE WHEN now.genre_ids IS DISTINCT FROM old.genre_ids THEN 'genre_ids' END,
               CASE WHEN now.release_date IS DISTINCT FROM old.release_date THEN 'release_date' END
           ], lambda field: field IS NOT NULL AND now.id = old.id) AS changed_fields
    FROM listings AS now
    FULL JOIN listings AS old ON now.id = old.id AND now.number = old.number + 1
)
SELECT extract_date, id,
       CASE WHEN NOT is_listed THEN 'left'
            WHEN was_listed THEN 'edited'
            WHEN number = debut THEN 'new'
            ELSE 'returned' END AS change,
       changed_fields
FROM compared
JOIN (SELECT DISTINCT number, extract_date FROM listings) USING (number)
JOIN (SELECT id, min(number) AS debut FROM listings GROUP BY id) USING (id)
WHERE number > 1 AND (is_listed <> was_listed OR len(changed_fields) > 0)
