-- The distinct responses per ten minutes.
SELECT time_bucket(INTERVAL 10 MINUTES, make_timestamp(epoch_us(fetched_at))) AS window_start,
       count(*) AS n_responses, count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (records IS NULL) AS n_unusable,
       coalesce(sum(len(records)), 0)::BIGINT AS n_records
FROM (${opened_responses})
WHERE feed = 'movies'
GROUP BY window_start
