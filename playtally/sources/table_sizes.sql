-- The number of stored rows in each table, topic and load file.
SELECT 'content_catalog' AS table_name, count(*) AS row_count FROM content_catalog
UNION ALL SELECT 'engagement_events', count(*) FROM engagement_events
UNION ALL SELECT 'content_cdc_log', count(*) FROM content_cdc_log
UNION ALL SELECT 'event_cdc_log', count(*) FROM event_cdc_log
UNION ALL SELECT 'content_upsert_log', count(*) FROM content_upsert_log
UNION ALL SELECT 'event_json_log', count(*) FROM event_json_log
UNION ALL SELECT 'event_mixed_log', count(*) FROM event_mixed_log
UNION ALL SELECT 'content_staging', count(*) FROM content_staging
UNION ALL SELECT 'event_staging', count(*) FROM event_staging
UNION ALL SELECT 'content_redelivery_log', count(*) FROM content_redelivery_log
UNION ALL SELECT 'event_redelivery_log', count(*) FROM event_redelivery_log
