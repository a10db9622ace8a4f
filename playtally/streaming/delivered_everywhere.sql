-- Per item, the rows in the table and the changes that were scored and posted.
-- uses: enriched_keyed_topic, enriched_log
SELECT
    content_id, count(*) FILTER (is_stored) AS stored_rows, count(content_type) AS typed_rows,
    (count(*) FILTER (NOT is_stored))::DOUBLE AS total, count(*) FILTER (NOT is_stored) AS posts
FROM (
    SELECT content_id, content_type, true AS is_stored FROM enriched_keyed_topic
    UNION ALL
    SELECT content_id, NULL, false FROM enriched_log WHERE content_id <> ''
)
GROUP BY content_id
