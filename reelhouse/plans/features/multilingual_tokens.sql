-- Terms in any script, without English stop words or those of the movie's language.
WITH cleaned AS (
    SELECT id, coalesce(nullif(lower(original_language), ''), 'unknown') AS lang,
           lower(regexp_replace(concat_ws(' ', title, overview, genre_names),
                                '[^\p{L}\p{M}\p{Nd}_\p{Z}\t-\r\x{85}]', '', 'g')) AS content
    FROM movie_catalog
), lists AS (
    SELECT spoken.lang, list(word) AS words
    FROM (SELECT DISTINCT lang FROM cleaned) AS spoken
    LEFT JOIN stop_words ON stop_words.lang IN ('en', spoken.lang)
    GROUP BY spoken.lang
), split AS (
    SELECT id, lang,
           list_filter(regexp_extract_all(content, '[^\p{Z}\t-\r\x{85}]+'),
                       lambda token: NOT list_contains(words, token)) AS terms
    FROM cleaned JOIN lists USING (lang)
)
SELECT *, len(list_filter(terms, lambda term: regexp_matches(term, '[^\x00-\x7f]')))::INT
              AS n_non_ascii
FROM split
