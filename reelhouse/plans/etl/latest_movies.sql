-- Each movie's best row in `movie_records`.
FROM movie_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY extract_date DESC NULLS LAST, ${known_popularity} DESC NULLS LAST,
             source_file, entry_no) = 1
