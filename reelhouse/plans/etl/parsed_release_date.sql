-- An expression: `release_date` as a date, if it is exactly yyyy-MM-dd and a real day.
CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
     THEN try_cast(release_date AS DATE) END
