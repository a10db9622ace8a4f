-- The scores after a stop, after resuming and after a replay, and what each run read.
-- uses: accepted_records
SELECT
    run_name, content_id, count(*)::DOUBLE AS total,
    last(ts_epoch ORDER BY log_ts, log_partition, log_offset) AS last_ts,
    count(*) FILTER (run_name <> 'resumed' OR log_ts >= TIMESTAMP '2025-03-30') AS consumed
FROM (SELECT *, unnest(['stopped', 'resumed', 'replayed']) AS run_name FROM accepted_records)
WHERE run_name <> 'stopped' OR log_ts < TIMESTAMP '2025-03-30'
GROUP BY run_name, content_id
