-- The JSON type of every member in every record, counted per run.
WITH records AS (
    FROM (SELECT run_date, unnest(records) AS r FROM (${opened_responses}) WHERE feed = 'movies')
    WHERE json_type(r) = 'OBJECT'
), fields AS (
    SELECT field, min(run_date) AS first_seen
    FROM (SELECT run_date, unnest(json_keys(r)) AS field FROM records)
    GROUP BY field
), typed AS (
    SELECT run_date, field, first_seen, json_type(r, '/' || field) AS kind FROM records, fields
), counted AS (
    SELECT run_date, field, first_seen, count(*) AS n_records,
           CASE WHEN kind IS NULL THEN 'absent'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type
    FROM typed
    GROUP BY ALL
)
SELECT run_date, field, json_type, n_records,
       n_records / sum(n_records) OVER (PARTITION BY run_date, field) AS share, first_seen
FROM counted
