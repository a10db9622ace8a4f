-- Per starting week, the users who were active each number of weeks later.
-- uses: stored_events
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM stored_events WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY cohort_week
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
