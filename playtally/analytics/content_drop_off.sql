-- Per item and tenth of its length, the users whose longest engagement got that far.
-- uses: typed_events
WITH progress AS (
    SELECT content_id, user_id, length_seconds, max(duration_ms) AS longest_ms
    FROM typed_events
    WHERE length_seconds > 0 AND event_type IN ('play', 'finish') AND user_id IS NOT NULL AND duration_ms > 0
    GROUP BY ALL
)
SELECT
    content_id, step::INTEGER AS tenth, count(*) AS users,
    count(*) FILTER (longest_ms >= step * length_seconds * 100) AS reached, reached / users AS share
FROM (SELECT *, unnest(range(1, 11)) AS step FROM progress)
GROUP BY content_id, step
