-- The exported catalogue after each id's last upsert or delete.
-- uses: stored_items, item_upserts
SELECT * FROM stored_items ANTI JOIN item_upserts USING (id)
UNION ALL
SELECT id, slug, title, content_type, length_seconds, publish_ts FROM item_upserts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_ts DESC, log_partition DESC, log_offset DESC) = 1
    AND op = 'upsert'
