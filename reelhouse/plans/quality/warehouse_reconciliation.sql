-- The warehouse's movies beside the archive's.
SELECT id,
       CASE WHEN w.id IS NULL THEN 'missing'
            WHEN a.id IS NULL THEN 'orphan'
            WHEN w.extract_date IS NOT DISTINCT FROM a.extract_date THEN 'current'
            WHEN w.extract_date IS NULL OR w.extract_date < a.extract_date THEN 'stale'
            ELSE 'ahead' END AS status,
       w.extract_date AS warehouse_date, a.extract_date AS archive_date,
       list_filter([
           CASE WHEN w.title IS DISTINCT FROM a.title THEN 'title' END,
           CASE WHEN w.overview IS DISTINCT FROM a.overview THEN 'overview' END,
           CASE WHEN w.popularity IS DISTINCT FROM a.popularity THEN 'popularity' END,
           CASE WHEN w.release_date IS DISTINCT FROM a.release_date THEN 'release_date' END,
           CASE WHEN w.genre_names IS DISTINCT FROM a.genre_names THEN 'genre_names' END
       ], lambda field: field IS NOT NULL AND w.id = a.id) AS differing
FROM movie_catalog AS w FULL JOIN (${transform_movies}) AS a USING (id)
