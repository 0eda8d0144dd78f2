-- Each genre's latest row in `genre_records`.
SELECT id, name, extract_date
FROM genre_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY extract_date DESC NULLS LAST, source_file, entry_no) = 1
