-- The offered catalogue lines, each once.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(publish_ts)) AS publish_ts) FROM content_staging
