-- The terms of `movies` when empty tokens stay unless they trail.
WITH english AS (SELECT coalesce(list(word), []) AS words FROM stop_words WHERE lang = 'en'),
cleaned AS (
    SELECT id,
           lower(regexp_replace(concat_ws(' ', title, overview, genre_names),
                                '[^A-Za-z0-9_\t-\r ]', '', 'g')) AS content,
           rtrim(regexp_replace(content, '[\t-\r]', ' ', 'g'), ' ') AS trimmed
    FROM movies
)
SELECT id, list_filter(CASE WHEN trimmed = '' AND content <> '' THEN []
                            ELSE string_split(trimmed, ' ') END,
                       lambda token: NOT list_contains(words, token)) AS terms
FROM cleaned, english
