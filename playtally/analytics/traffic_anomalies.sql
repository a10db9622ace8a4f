-- Each hour's events against the same hour of the seven days before.
-- uses: stored_events
WITH hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT event_ts::DATE AS day FROM stored_events)
), volumes AS (
    SELECT hour_start, count(id) AS events
    FROM hours LEFT JOIN stored_events ON date_trunc('hour', event_ts) = hour_start
    GROUP BY hour_start
)
SELECT
    this.hour_start, this.events, coalesce(sum(earlier.events), 0) / 7 AS baseline_mean,
    CASE WHEN count(earlier.events) = 7 AND min(earlier.events) < max(earlier.events)
        THEN (this.events - baseline_mean) / stddev_samp(earlier.events) END AS z_score
FROM volumes AS this
LEFT JOIN volumes AS earlier
    ON hour(earlier.hour_start) = hour(this.hour_start)
    AND earlier.hour_start BETWEEN this.hour_start - INTERVAL 7 DAY AND this.hour_start - INTERVAL 1 DAY
GROUP BY this.hour_start, this.events
