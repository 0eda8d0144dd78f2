-- The rows of `texts` with their `text` cleaned, split, and freed of English stop words.
WITH english AS (SELECT coalesce(list(word), []) AS words FROM stop_words WHERE lang = 'en'),
split AS (
    SELECT * EXCLUDE (text),
           lower(regexp_replace(text, '[^A-Za-z0-9_\t-\r ]', '', 'g')) AS content,
           regexp_extract_all(content, '[a-z0-9_]+') AS tokens
    FROM texts
)
SELECT split.*, list_filter(tokens, lambda token: NOT list_contains(words, token)) AS terms
FROM split, english
