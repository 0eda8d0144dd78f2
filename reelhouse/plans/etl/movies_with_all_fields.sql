-- The weekly run's movies with two members that only landed records have.
SELECT movies.*, runtime, origin_country
FROM (${weekly_etl_run}) movies LEFT JOIN (${evolve_movie_schema}) USING (id, extract_date)
