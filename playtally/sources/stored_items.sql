-- The exported catalogue, with times as UTC wall clock.
SELECT * REPLACE (make_timestamp(epoch_us(publish_ts)) AS publish_ts) FROM content_catalog
