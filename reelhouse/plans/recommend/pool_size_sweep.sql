-- The coverage of three pool sizes.
FROM (WITH choice AS (SELECT 625 AS pool_size) FROM (${pool_coverage}))
UNION ALL
FROM (WITH choice AS (SELECT 2500 AS pool_size) FROM (${pool_coverage}))
UNION ALL
FROM (WITH choice AS (SELECT 10000 AS pool_size) FROM (${pool_coverage}))
