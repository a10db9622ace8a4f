-- A trip through a keyed topic leaves the enriched events as they were.
-- uses: enriched_events
SELECT * FROM enriched_events
