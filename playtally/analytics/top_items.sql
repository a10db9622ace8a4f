-- The ten best items by total and by last-seen time.
-- uses: fanned_out_scores
SELECT
    board, (row_number() OVER (PARTITION BY board ORDER BY score DESC, content_id DESC))::INTEGER AS place,
    content_id, score
FROM (
    SELECT 'total' AS board, content_id, total::BIGINT AS score FROM fanned_out_scores
    UNION ALL
    SELECT 'last_ts', content_id, last_ts FROM fanned_out_scores
)
QUALIFY place <= 10
