-- The keyed catalogue topic as typed upserts and deletes.
-- uses: item_upserts
SELECT log_partition, log_offset, op, version_ts, id, slug, title, content_type, length_seconds, publish_ts
FROM item_upserts
