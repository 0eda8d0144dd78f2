-- The stretches of pages without a usable response, from spelling out every page of every run.
WITH responses AS (FROM (${opened_responses}) WHERE feed = 'movies'),
expected AS (
    SELECT run_date, unnest(generate_series(1, (SELECT max(page) FROM responses))) AS page
    FROM (SELECT DISTINCT run_date FROM responses)
), lacking AS (
    SELECT run_date, page, count(response_id) AS n_failed,
           page - row_number() OVER (PARTITION BY run_date ORDER BY page) AS stretch
    FROM expected LEFT JOIN responses USING (run_date, page)
    GROUP BY run_date, page
    HAVING count(records) = 0
)
SELECT run_date, min(page) AS first_page, max(page) AS last_page, count(*) AS n_pages,
       sum(n_failed)::BIGINT AS n_failed
FROM lacking
GROUP BY run_date, stretch
