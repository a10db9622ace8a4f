-- The ten catalogue items with the most play time per week and type.
-- uses: stored_events, stored_items
WITH played AS (
    SELECT date_trunc('week', event_ts)::DATE AS week_start, content_type, content_id, title,
        sum(duration_ms)::BIGINT AS play_ms
    FROM stored_events AS e JOIN stored_items AS c ON e.content_id = c.id
    WHERE event_type = 'play' AND duration_ms > 0
    GROUP BY ALL
)
SELECT
    week_start, content_type, (row_number() OVER (chart ORDER BY play_ms DESC, content_id DESC))::INTEGER AS place,
    content_id, title, play_ms, play_ms / sum(play_ms) OVER chart AS share
FROM played
WINDOW chart AS (PARTITION BY week_start, content_type)
QUALIFY place <= 10
