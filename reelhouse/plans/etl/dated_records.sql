-- The distinct rows of `archive` with the date in their file's name.
SELECT DISTINCT ON (source_file, entry_no) * EXCLUDE (landed_at),
       try_strptime(regexp_extract(source_file, '_([0-9]{8})\.json', 1), '%Y%m%d')::DATE
           AS extract_date
FROM archive
