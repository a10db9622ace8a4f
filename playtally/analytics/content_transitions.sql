-- Per ordered pair of items, the moves, their users and their share of the moves out.
-- uses: moves_between_items
SELECT
    from_id, to_id, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS probability
FROM moves_between_items
GROUP BY from_id, to_id
