-- The outcome of every offered event line, and the serial ids of the inserted ones.
-- uses: event_lines, stored_events, stored_items
WITH checked AS (
    SELECT *,
        CASE
            WHEN NOT regexp_full_match(content_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                THEN 'bad_content_id'
            WHEN NOT regexp_full_match(user_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                THEN 'bad_user_id'
            WHEN event_type NOT IN ('play', 'pause', 'finish', 'click') THEN 'bad_type'
            WHEN NOT json_valid(raw_payload) THEN 'bad_payload'
            WHEN content_id IS NOT NULL AND lower(content_id) NOT IN (SELECT id FROM stored_items)
                THEN 'unknown_content'
            ELSE 'inserted'
        END AS outcome
    FROM event_lines
)
SELECT
    line_no, outcome,
    (SELECT coalesce(max(id), 0) FROM stored_events) + row_number() OVER (ORDER BY line_no) AS id,
    lower(content_id) AS content_id, lower(user_id) AS user_id, event_type,
    coalesce(event_ts, TIMESTAMP '2025-04-02') AS event_ts, duration_ms, device, raw_payload
FROM checked WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT * FROM checked WHERE outcome <> 'inserted'
