-- One row per record in the latest usable response of each feed, run and page.
WITH chosen AS (
    FROM (${opened_responses})
    WHERE records IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, run_date, page ORDER BY fetched_at DESC, response_id DESC) = 1
), slots AS (
    SELECT feed, run_date, page, response_id,
           generate_subscripts(records, 1)::INT AS slot, unnest(records) AS r
    FROM chosen
)
SELECT *,
    row_number() OVER (PARTITION BY feed, run_date ORDER BY page, slot) AS entry_no,
    CASE WHEN json_type(r, 'id') LIKE '%BIGINT' THEN (r ->> 'id')::BIGINT END AS id,
    CASE WHEN json_type(r, 'name') = 'VARCHAR' THEN r ->> 'name' END AS name,
    CASE WHEN json_type(r, 'title') = 'VARCHAR' THEN r ->> 'title' END AS title,
    CASE WHEN json_type(r, 'original_title') = 'VARCHAR'
         THEN r ->> 'original_title' END AS original_title,
    CASE WHEN json_type(r, 'original_language') = 'VARCHAR'
         THEN r ->> 'original_language' END AS original_language,
    CASE WHEN json_type(r, 'overview') = 'VARCHAR' THEN r ->> 'overview' END AS overview,
    CASE WHEN json_type(r, 'popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (r ->> 'popularity')::DOUBLE END AS popularity,
    CASE WHEN json_type(r, 'vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (r ->> 'vote_average')::DOUBLE END AS vote_average,
    CASE WHEN json_type(r, 'vote_count') LIKE '%BIGINT'
         THEN (r ->> 'vote_count')::BIGINT END AS vote_count,
    CASE WHEN json_type(r, 'genre_ids') = 'ARRAY'
         THEN (r -> 'genre_ids')::BIGINT[] END AS genre_ids,
    CASE WHEN json_type(r, 'release_date') = 'VARCHAR'
         THEN r ->> 'release_date' END AS release_date,
    CASE WHEN json_type(r, 'video') = 'BOOLEAN' THEN (r ->> 'video')::BOOLEAN END AS video,
    CASE WHEN json_type(r, 'adult') = 'BOOLEAN' THEN (r ->> 'adult')::BOOLEAN END AS adult,
    CASE WHEN json_type(r, 'media_type') = 'VARCHAR' THEN r ->> 'media_type' END AS media_type,
    CASE WHEN json_type(r, 'poster_path') = 'VARCHAR' THEN r ->> 'poster_path' END AS poster_path,
    CASE WHEN json_type(r, 'backdrop_path') = 'VARCHAR'
         THEN r ->> 'backdrop_path' END AS backdrop_path
FROM slots
