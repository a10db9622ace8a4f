-- Users labelled with the least id that shared addresses connect them to.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, raw_payload ->> '$.ip' AS ip FROM engagement_events WHERE ip <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT one.user_id AS a, other.user_id AS b
    FROM sightings AS one JOIN sightings AS other ON one.ip = other.ip AND one.user_id <> other.user_id
), labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT user_id, user_id FROM engagement_events WHERE user_id IS NOT NULL
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels JOIN links ON labels.node = links.a JOIN recurring.labels AS known ON known.node = links.b
    WHERE labels.label < known.label
    GROUP BY links.b
)
SELECT node AS user_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
