-- needs: _applications_enriched
SELECT DISTINCT * EXCLUDE (source_file, line_no) FROM _applications_enriched
WHERE NOT (application_id IS NOT NULL AND event_ts IS NOT NULL AND region_code IS NOT NULL)
