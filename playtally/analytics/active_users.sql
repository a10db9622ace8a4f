-- Per date, the distinct users of that day and of the 7 and 28 days ending on it.
-- uses: stored_events
WITH visits AS (
    SELECT DISTINCT user_id, event_ts::DATE AS day, min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM stored_events WHERE user_id IS NOT NULL
)
SELECT
    event_date,
    count(*) FILTER (day = event_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (day = event_date AND day = first_day) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM visits) JOIN visits ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
