-- The repeated deliveries of the mixed topic that each candidate period would catch.
-- uses: accepted_records
WITH repeated AS (
    SELECT epoch_us(log_ts) - epoch_us(min(log_ts) OVER (PARTITION BY id)) AS waited
    FROM accepted_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts, log_partition, log_offset) > 1
)
SELECT
    period_seconds,
    (SELECT count(*) FROM repeated) AS repeats,
    (SELECT count(*) FROM repeated WHERE waited < period_seconds * 1000000::BIGINT) AS caught,
    (SELECT count(*) FROM repeated WHERE waited >= period_seconds * 1000000::BIGINT) AS missed
FROM unnest([1, 5, 30, 60, 300, 1200, 3600, 21600, 86400, 604800]) AS candidates(period_seconds)
