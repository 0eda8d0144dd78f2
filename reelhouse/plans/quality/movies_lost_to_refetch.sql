-- The movies that a run fetched only in responses which a later fetch of their page replaced.
WITH fetched AS (
    SELECT run_date, page, response_id,
           CASE WHEN json_type(r, 'id') LIKE '%BIGINT' THEN (r ->> 'id')::BIGINT END AS id
    FROM (SELECT *, unnest(records) AS r FROM (${opened_responses}) WHERE feed = 'movies')
)
SELECT run_date, id, min(page) AS first_page, count(DISTINCT response_id) AS n_responses
FROM fetched ANTI JOIN (${land_movie_snapshots}) USING (run_date, id)
WHERE id IS NOT NULL
GROUP BY run_date, id
