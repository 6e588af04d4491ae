-- needs: _applications_enriched
SELECT * FROM _applications_enriched
WHERE application_id IS NOT NULL AND event_ts IS NOT NULL AND region_code IS NOT NULL
