-- The upserts and deletes of the keyed catalogue topic.
SELECT
    log_partition, log_offset, make_timestamp(epoch_us(log_ts)) AS log_ts,
    CASE WHEN msg_value IS NULL THEN 'delete' ELSE 'upsert' END AS op,
    key ->> 'id' AS id,
    doc ->> 'slug' AS slug,
    doc ->> 'title' AS title,
    doc ->> 'content_type' AS content_type,
    TRY_CAST(regexp_extract(doc ->> 'length_seconds', '^-?[0-9]+$') AS INTEGER) AS length_seconds,
    date_trunc('millisecond', make_timestamp(epoch_us(TRY_CAST(
        regexp_extract(doc ->> 'publish_ts', '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?$')
        || CASE WHEN regexp_matches(doc ->> 'publish_ts', '(Z|[-+]\d\d:\d\d)$') THEN '' ELSE 'Z' END
        AS TIMESTAMPTZ
    )))) AS publish_ts,
    CASE WHEN msg_value IS NULL THEN make_timestamp(epoch_us(log_ts)) ELSE publish_ts END AS version_ts
FROM (
    SELECT *, TRY_CAST(try(decode(msg_key)) AS JSON) AS key, TRY_CAST(try(decode(msg_value)) AS JSON) AS doc
    FROM content_upsert_log
)
WHERE (key ->> 'id') IS NOT NULL AND (msg_value IS NULL OR json_type(doc) = 'OBJECT')
