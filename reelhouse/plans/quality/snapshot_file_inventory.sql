-- Every raw file with its size and delay.
WITH rows AS (
    SELECT 'movies' AS feed, source_file, entry_no, id, landed_at FROM movie_snapshots
    UNION ALL
    SELECT 'genres', source_file, entry_no, id, landed_at FROM genre_snapshots
), files AS (
    SELECT feed, source_file,
           try_strptime(regexp_extract(source_file, '_([0-9]{8})\.json', 1), '%Y%m%d')::DATE
               AS extract_date,
           count(*) AS n_rows, count(DISTINCT entry_no) AS n_records, count(DISTINCT id) AS n_ids,
           make_timestamp(epoch_us(max(landed_at))) AS landed
    FROM rows
    GROUP BY feed, source_file
)
SELECT * EXCLUDE (landed), (landed::DATE - extract_date)::INT AS days_late,
       EXISTS (
           FROM files AS other
           WHERE other.feed = files.feed AND other.extract_date > files.extract_date
             AND other.landed < files.landed
       ) AS out_of_order
FROM files
