-- For each item, the ten most similar audiences among those that share two users.
-- uses: audience_overlaps
SELECT
    content_id,
    (row_number() OVER (
        PARTITION BY content_id ORDER BY shared_users / either_users DESC, shared_users DESC, other_id
    ))::INTEGER AS place,
    other_id, shared_users, shared_users / either_users AS similarity
FROM audience_overlaps
WHERE shared_users >= 2
QUALIFY place <= 10
