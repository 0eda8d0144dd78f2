-- The unusable responses, and whether their page has a usable one.
SELECT feed, response_id, run_date, page, http_status,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            ELSE 'no_array' END AS reason,
       bool_or(records IS NOT NULL) OVER (PARTITION BY feed, run_date, page) AS recovered
FROM (${opened_responses})
QUALIFY records IS NULL
