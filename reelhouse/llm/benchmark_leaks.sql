WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, ${plain_words} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, ${plain_words} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), following AS (
    SELECT row_no, place, list(word) OVER onwards AS ahead
    FROM words
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), phrases AS (
    SELECT row_no, place, unnest([ahead[:n + 1] FOR n IN range(len(ahead))]) AS phrase
    FROM following
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase)
), runs AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY row_no ORDER BY place) AS run FROM hits
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated,
       count(DISTINCT run) AS n_spans
FROM texts LEFT JOIN runs USING (row_no)
GROUP BY row_no, doc_id
