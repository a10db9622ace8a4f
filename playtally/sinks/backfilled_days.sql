-- The enriched events with their date.
-- uses: enriched_events
SELECT *, event_ts::DATE AS event_date FROM enriched_events
