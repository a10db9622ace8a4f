-- The messages of the mixed topic per ten minutes of log time and verdict, with their greatest age.
-- uses: mixed_messages
WITH timed AS (
    SELECT log_ts, reason, record ->> 'event_ts' AS sent_ts, TRY_CAST(
        regexp_extract(sent_ts, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?$')
        || CASE WHEN regexp_matches(sent_ts, '(Z|[-+]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    ) AS event_time
    FROM mixed_messages
)
SELECT
    time_bucket(INTERVAL 10 MINUTE, log_ts) AS window_start, coalesce(reason, 'accepted') AS verdict,
    count(*) AS messages,
    max(coalesce(floor(epoch(log_ts)) - floor(epoch(event_time)), 0))::BIGINT AS max_age_seconds
FROM timed
GROUP BY ALL
