-- The accepted messages of the mixed topic with their fields and message time.
-- uses: mixed_messages
SELECT
    log_partition, log_offset, log_ts, shape,
    TRY_CAST(regexp_extract(record ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
    record ->> 'content_id' AS content_id,
    record ->> 'user_id' AS user_id,
    record ->> 'event_type' AS event_type,
    TRY_CAST(regexp_extract(record ->> 'duration_ms', '^-?\d+(\.\d+)?([eE][-+]?\d+)?$') AS DOUBLE) AS duration_ms,
    record ->> 'device' AS device,
    record ->> 'event_ts' AS event_ts,
    date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(
        regexp_extract(event_ts, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?$')
        || CASE WHEN regexp_matches(event_ts, '(Z|[-+]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    )))) AS event_time,
    floor(epoch(coalesce(event_time, log_ts)))::BIGINT AS ts_epoch,
    printf('%.2f', duration_ms / 1000)::DOUBLE AS engagement_seconds
FROM mixed_messages
WHERE reason IS NULL
