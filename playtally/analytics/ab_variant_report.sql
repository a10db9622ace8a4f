-- Finish rates of the two arms by content type, with a two-proportion z-test.
-- uses: typed_events
WITH arms AS (
    SELECT user_id, first(raw_payload ->> '$.ab' ORDER BY event_ts, id) AS arm
    FROM typed_events WHERE (raw_payload ->> '$.ab') IN ('A', 'B')
    GROUP BY user_id
), players AS (
    SELECT content_type, user_id, arm, bool_or(event_type = 'finish') AS finished
    FROM typed_events JOIN arms USING (user_id)
    WHERE content_type IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(event_type = 'play')
), counts AS (
    SELECT content_type,
        count(*) FILTER (arm = 'A') AS users_a, count(*) FILTER (arm = 'A' AND finished) AS finishers_a,
        count(*) FILTER (arm = 'B') AS users_b, count(*) FILTER (arm = 'B' AND finished) AS finishers_b,
        count(*) FILTER (finished) / count(*) AS pooled
    FROM players GROUP BY content_type
)
SELECT * EXCLUDE (pooled),
    finishers_b / nullif(users_b, 0) - finishers_a / nullif(users_a, 0) AS rate_gap,
    CASE WHEN rate_gap IS NOT NULL AND pooled NOT IN (0, 1)
        THEN rate_gap / sqrt(pooled * (1 - pooled) * (1 / users_a + 1 / users_b)) END AS z_score
FROM counts
