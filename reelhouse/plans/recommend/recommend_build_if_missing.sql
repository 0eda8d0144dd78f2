-- The recommendations from a freshly built movie table and from the existing one.
WITH movies AS (${weekly_etl_run})
SELECT 'missing' AS scenario, * FROM (${each_pair_once})
UNION ALL
SELECT 'present', * FROM (${recommend_top3})
