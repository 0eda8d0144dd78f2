-- Movies with several records in one snapshot.
SELECT extract_date, id, count(*) AS n_records,
       count(DISTINCT struct_pack(title, overview, genre_ids, release_date)) AS n_variants,
       min(${known_popularity}) AS min_popularity,
       max(${known_popularity}) AS max_popularity
FROM (${movie_records})
WHERE extract_date IS NOT NULL AND id IS NOT NULL
GROUP BY extract_date, id
HAVING count(*) > 1
