-- Catalog movies for the movies that only the archive has.
WITH movies AS (FROM (${transform_movies}) ANTI JOIN movie_catalog USING (id)),
probes AS (${frozen_weights}),
targets AS (${movie_term_weights})
FROM (${best_three})
