-- Every row constraint that a line of either load file breaks.
-- uses: content_lines, event_lines
SELECT 'content_staging' AS table_name, line_no, 'bad_id' AS rule_name, id AS bad_value FROM content_lines
WHERE id IS NULL OR NOT regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
UNION ALL
SELECT 'content_staging', line_no, 'null_slug', slug FROM content_lines WHERE slug IS NULL
UNION ALL
SELECT 'content_staging', line_no, 'null_title', title FROM content_lines WHERE title IS NULL
UNION ALL
SELECT 'content_staging', line_no, 'bad_type', content_type FROM content_lines
WHERE content_type NOT IN ('podcast', 'newsletter', 'video')
UNION ALL
SELECT 'event_staging', line_no, 'bad_content_id', content_id FROM event_lines
WHERE NOT regexp_full_match(content_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
UNION ALL
SELECT 'event_staging', line_no, 'bad_user_id', user_id FROM event_lines
WHERE NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
UNION ALL
SELECT 'event_staging', line_no, 'bad_type', event_type FROM event_lines
WHERE event_type NOT IN ('play', 'pause', 'finish', 'click')
UNION ALL
SELECT 'event_staging', line_no, 'bad_payload', raw_payload FROM event_lines WHERE NOT json_valid(raw_payload)
