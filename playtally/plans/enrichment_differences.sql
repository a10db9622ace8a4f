-- Per day, how enriching with the current catalogue differs from enriching with the version of the event's time.
-- uses: enriched_events, enriched_events_by_version
SELECT
    now.event_ts::DATE AS event_date, count(*) AS events,
    count(*) FILTER (now.content_type IS NULL) AS untyped_now,
    count(*) FILTER (past.content_type IS NULL) AS untyped_then,
    count(*) FILTER (now.content_type IS DISTINCT FROM past.content_type) AS other_type,
    count(*) FILTER (now.length_seconds IS DISTINCT FROM past.length_seconds) AS other_length,
    count(*) FILTER (now.engagement_pct IS DISTINCT FROM past.engagement_pct) AS other_pct
FROM enriched_events AS now JOIN enriched_events_by_version AS past USING (id)
GROUP BY ALL
