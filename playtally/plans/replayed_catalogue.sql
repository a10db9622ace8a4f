-- The items whose last captured change is no delete.
-- uses: last_item_changes
SELECT id, slug, title, content_type, length_seconds, publish_ts FROM last_item_changes WHERE op <> 'd'
