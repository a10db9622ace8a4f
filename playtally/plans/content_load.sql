-- The outcome of every offered catalogue line, from inserting the valid ones one at a time.
-- uses: content_lines, stored_items
WITH RECURSIVE checked AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), false)
                THEN 'bad_id'
            WHEN slug IS NULL THEN 'null_slug'
            WHEN title IS NULL THEN 'null_title'
            WHEN content_type NOT IN ('podcast', 'newsletter', 'video') THEN 'bad_type'
        END AS violation
    FROM content_lines
), queue AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY line_no) AS turn, line_no, lower(id) AS id, slug,
        lower(id) IN (SELECT id FROM stored_items) AS id_stored,
        slug IN (SELECT slug FROM stored_items) AS slug_stored
    FROM checked WHERE violation IS NULL
), turns (turn, line_no, verdict, ids, slugs) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT queue.turn, queue.line_no,
        CASE
            WHEN id_stored OR list_contains(ids, id) THEN 'id_taken'
            WHEN slug_stored OR list_contains(slugs, slug) THEN 'slug_taken'
            ELSE 'inserted'
        END AS decided,
        CASE WHEN decided = 'inserted' THEN list_append(ids, id) ELSE ids END,
        CASE WHEN decided = 'inserted' THEN list_append(slugs, slug) ELSE slugs END
    FROM turns JOIN queue ON queue.turn = turns.turn + 1
)
SELECT
    line_no, coalesce(violation, verdict) AS outcome,
    CASE WHEN verdict = 'inserted' THEN lower(id) ELSE id END AS id,
    slug, title, content_type, length_seconds,
    coalesce(publish_ts, CASE WHEN verdict = 'inserted' THEN TIMESTAMP '2025-04-02' END) AS publish_ts
FROM checked LEFT JOIN turns USING (line_no)
