-- The positive cosines between all `movies` and the most popular ones, at the width in `setting`.
WITH pool AS (${most_popular})
FROM (${similarities_to_pool})
