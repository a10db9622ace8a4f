-- Per hour, percentiles of the time from commit to topic.
-- uses: event_changes
WITH lags AS (
    SELECT date_trunc('hour', log_ts) AS hour_start, epoch_ms(log_ts) - commit_ms AS lag_ms,
        row_number() OVER (PARTITION BY hour_start ORDER BY lag_ms) AS place,
        count(*) OVER (PARTITION BY hour_start) AS places
    FROM event_changes WHERE commit_ms IS NOT NULL
)
SELECT
    hour_start, count(*) AS changes,
    min(lag_ms) FILTER (place * 100 >= places * 50) AS p50_ms,
    min(lag_ms) FILTER (place * 100 >= places * 99) AS p99_ms,
    max(lag_ms) AS max_ms, count(*) FILTER (lag_ms > 5000) AS slow_changes
FROM lags
GROUP BY hour_start
