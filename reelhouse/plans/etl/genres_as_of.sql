-- The genre dictionary as of each `run_date` in `runs`.
SELECT run_date, id AS genre_id, name
FROM runs JOIN (${genre_records}) ON extract_date <= run_date
QUALIFY row_number() OVER (
    PARTITION BY run_date, id ORDER BY extract_date DESC, source_file, entry_no) = 1
