-- Each landed movie's best record, with two members that the source added over time.
SELECT id, title, popularity, video,
       CASE WHEN json_type(r, 'runtime') LIKE '%BIGINT'
            THEN (r ->> 'runtime')::BIGINT END AS runtime,
       CASE WHEN json_type(r, 'origin_country') = 'ARRAY'
            THEN (r -> 'origin_country')::VARCHAR[] END AS origin_country,
       run_date AS extract_date
FROM (${landed_records})
WHERE feed = 'movies' AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY run_date DESC, popularity DESC NULLS LAST, entry_no) = 1
