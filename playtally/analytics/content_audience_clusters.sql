-- Items labelled with the least id that strong audience overlaps connect them to.
-- uses: audience_overlaps
WITH RECURSIVE links AS MATERIALIZED (
    SELECT content_id AS a, other_id AS b FROM audience_overlaps
    WHERE shared_users >= 3 AND shared_users * 10 >= either_users
), labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT content_id, content_id FROM engagement_events WHERE content_id IS NOT NULL
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels JOIN links ON labels.node = links.a JOIN recurring.labels AS known ON known.node = links.b
    WHERE labels.label < known.label
    GROUP BY links.b
)
SELECT node AS content_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
