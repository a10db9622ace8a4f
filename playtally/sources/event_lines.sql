-- The offered event lines, each once.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts) FROM event_staging
