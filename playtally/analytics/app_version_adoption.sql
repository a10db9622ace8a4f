-- Per date and device, each app version's events, users and share.
-- uses: stored_events
SELECT
    event_date, device, app_version, count(*) AS events, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, device) AS share
FROM (SELECT *, event_ts::DATE AS event_date, raw_payload ->> '$.app_version' AS app_version FROM stored_events)
GROUP BY event_date, device, app_version
