-- Every message of the mixed topic with its shape and record, or the reason why it is not accepted.
WITH parsed AS (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(log_ts)) AS log_ts, msg_value,
        try(decode(msg_value)) AS text, TRY_CAST(text AS JSON) AS doc
    FROM event_mixed_log
), shaped AS (
    SELECT *,
        CASE
            WHEN msg_value IS NULL THEN 'tombstone'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(text) THEN 'bad_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.payload') <> 'OBJECT' THEN 'bad_payload'
            WHEN lower(doc ->> '$.payload.__deleted') = 'true' THEN 'deleted'
        END AS defect,
        CASE
            WHEN defect IS NOT NULL THEN NULL
            WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN 'payload_after'
            WHEN json_type(doc, '$.payload') = 'OBJECT' THEN 'payload'
            WHEN json_type(doc, '$.after') = 'OBJECT' THEN 'after'
            ELSE 'flat'
        END AS shape
    FROM parsed
)
SELECT
    log_partition, log_offset, log_ts, msg_value, shape,
    CASE WHEN shape = 'flat' THEN doc ELSE json_extract(doc, '$.' || replace(shape, '_', '.')) END AS record,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN json_type(record, '$.content_id') = 'VARCHAR' AND (record ->> 'content_id') <> '' THEN NULL
        ELSE 'no_content_id'
    END AS reason
FROM shaped
