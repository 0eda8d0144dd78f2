WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, doc_id, place, list(word) OVER onwards AS phrase
    FROM words
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY len(phrase) = 13
), repeats AS (
    SELECT row_no, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), removed AS (
    SELECT DISTINCT row_no, unnest(range(place, place + 13)) AS place FROM repeats
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY row_no ORDER BY place) AS run FROM removed
)
SELECT texts.doc_id,
       count(word) AS n_words,
       count(run) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (run IS NULL), ''))
           AS kept_sha256,
       count(DISTINCT run) AS n_spans
FROM texts LEFT JOIN words USING (row_no) LEFT JOIN runs USING (row_no, place)
GROUP BY row_no, texts.doc_id
