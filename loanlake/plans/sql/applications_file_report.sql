-- needs: _applications_enriched
SELECT source_file,
  count(*) AS lines_count,
  count(*) FILTER (WHERE application_id IS NOT NULL AND event_ts IS NOT NULL AND region_code IS NOT NULL)
    AS clean_count,
  count(*) FILTER (WHERE NOT (application_id IS NOT NULL AND event_ts IS NOT NULL AND region_code IS NOT NULL))
    AS invalid_count,
  count(*) - count(DISTINCT line_no) AS repeated_lines,
  min(event_ts) AS first_event_ts,
  max(event_ts) AS last_event_ts
FROM _applications_enriched
GROUP BY source_file
