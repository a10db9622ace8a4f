-- The first offered line of each slug that the catalogue lacks.
-- uses: content_lines, stored_items
SELECT * FROM content_lines ANTI JOIN stored_items USING (slug)
WHERE slug IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY slug)
