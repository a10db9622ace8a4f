-- The captured catalogue changes with the fields of their rows.
WITH envelopes AS (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(log_ts)) AS log_ts, decode(msg_value)::JSON AS envelope
    FROM content_cdc_log
    WHERE msg_value IS NOT NULL
), changes AS (
    SELECT *, envelope ->> 'op' AS op, envelope -> (CASE WHEN op = 'd' THEN 'before' ELSE 'after' END) AS doc
    FROM envelopes
)
SELECT
    log_partition, log_offset, log_ts, op,
    TRY_CAST(regexp_extract(envelope ->> '$.source.lsn', '^-?[0-9]+$') AS BIGINT) AS commit_lsn,
    doc ->> 'id' AS id,
    doc ->> 'slug' AS slug,
    doc ->> 'title' AS title,
    doc ->> 'content_type' AS content_type,
    TRY_CAST(regexp_extract(doc ->> 'length_seconds', '^-?[0-9]+$') AS INTEGER) AS length_seconds,
    date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(
        regexp_extract(doc ->> 'publish_ts', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?$')
        || CASE WHEN regexp_matches(doc ->> 'publish_ts', '(Z|[-+]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    )))) AS publish_ts
FROM changes
