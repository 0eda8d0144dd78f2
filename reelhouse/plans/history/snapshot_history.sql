-- One listing per snapshot date and movie.
SELECT extract_date, id, title, overview, popularity, vote_average, vote_count, genre_ids,
       ${parsed_release_date} AS release_date
FROM (${movie_records})
WHERE extract_date IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY extract_date, id
    ORDER BY ${known_popularity} DESC NULLS LAST, source_file, entry_no) = 1
