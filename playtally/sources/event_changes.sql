-- The captured event changes with the fields of their rows.
WITH envelopes AS (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(log_ts)) AS log_ts, decode(msg_value)::JSON AS envelope
    FROM event_cdc_log
    WHERE msg_value IS NOT NULL
), changes AS (
    SELECT *, envelope ->> 'op' AS op, envelope -> (CASE WHEN op = 'd' THEN 'before' ELSE 'after' END) AS doc
    FROM envelopes
)
SELECT
    log_partition, log_offset, log_ts, op,
    TRY_CAST(regexp_extract(envelope ->> '$.source.lsn', '^-?[0-9]+$') AS BIGINT) AS commit_lsn,
    TRY_CAST(regexp_extract(envelope ->> '$.source.ts_ms', '^-?[0-9]+$') AS BIGINT) AS commit_ms,
    TRY_CAST(regexp_extract(doc ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
    doc ->> 'content_id' AS content_id,
    doc ->> 'user_id' AS user_id,
    doc ->> 'event_type' AS event_type,
    date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(
        regexp_extract(doc ->> 'event_ts', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?$')
        || CASE WHEN regexp_matches(doc ->> 'event_ts', '(Z|[-+]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    )))) AS event_ts,
    TRY_CAST(regexp_extract(doc ->> 'duration_ms', '^-?[0-9]+$') AS INTEGER) AS duration_ms,
    doc ->> 'device' AS device,
    doc ->> 'raw_payload' AS raw_payload
FROM changes
