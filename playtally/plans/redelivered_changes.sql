-- The keys that had a change delivered again, or whose last logged change was not committed last.
WITH messages AS (
    SELECT * REPLACE ('content_cdc_log' AS topic) FROM content_cdc_log
    UNION ALL BY NAME SELECT * REPLACE ('content_redelivery_log' AS topic) FROM content_redelivery_log
    UNION ALL BY NAME SELECT * REPLACE ('event_cdc_log' AS topic) FROM event_cdc_log
    UNION ALL BY NAME SELECT * REPLACE ('event_redelivery_log' AS topic) FROM event_redelivery_log
), changes AS (
    SELECT topic, log_ts, log_partition, log_offset, decode(msg_value)::JSON AS envelope, envelope ->> 'op' AS op,
        envelope ->> (CASE WHEN op = 'd' THEN '$.before.id' ELSE '$.after.id' END) AS id,
        (envelope ->> '$.source.lsn')::BIGINT AS commit_lsn
    FROM messages WHERE msg_value IS NOT NULL
), compared AS (
    SELECT topic, id, op AS applied_op, commit_lsn AS applied_lsn,
        first_value(op) OVER committed AS newest_op, first_value(commit_lsn) OVER committed AS newest_lsn,
        count(commit_lsn) OVER same_key - count(DISTINCT commit_lsn) OVER same_key AS repeats
    FROM changes
    WINDOW same_key AS (PARTITION BY topic, id),
        committed AS (PARTITION BY topic, id ORDER BY commit_lsn DESC NULLS LAST, op DESC)
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC
    ) = 1
)
SELECT
    topic, id, repeats, applied_lsn, newest_lsn,
    CASE
        WHEN (applied_lsn < newest_lsn) IS NOT TRUE OR (applied_op = 'd' AND newest_op = 'd') THEN 'none'
        WHEN applied_op = 'd' THEN 'lost'
        WHEN newest_op = 'd' THEN 'revived'
        ELSE 'reverted'
    END AS effect
FROM compared
WHERE repeats > 0 OR effect <> 'none'
