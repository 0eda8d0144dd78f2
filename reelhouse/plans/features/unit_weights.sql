-- The TF-IDF weights of `documents` under the counts of `fitted`.
WITH frequencies AS (
    SELECT term, count(DISTINCT id) AS df
    FROM (SELECT id, unnest(terms) AS term FROM fitted)
    GROUP BY term
), weighed AS (
    SELECT id, term, count(*)::INT AS tf,
           count(*) * ln(((SELECT count(*) FROM fitted) + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM (SELECT id, unnest(terms) AS term FROM documents) LEFT JOIN frequencies USING (term)
    GROUP BY id, term, df
)
SELECT *, coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY id)), 0), 0)
              AS unit_weight
FROM weighed
