-- The exported events, with times as UTC wall clock.
SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM engagement_events
