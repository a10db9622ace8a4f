-- By brute force, the shared and the combined audience of every pair of items with a common user.
WITH members AS (
    SELECT content_id, user_id, count(*) OVER (PARTITION BY content_id) AS audience
    FROM engagement_events
    WHERE content_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY content_id, user_id
)
SELECT
    a.content_id, b.content_id AS other_id,
    count(*) AS shared_users, a.audience + b.audience - count(*) AS either_users
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.content_id <> b.content_id
GROUP BY a.content_id, b.content_id, a.audience, b.audience
