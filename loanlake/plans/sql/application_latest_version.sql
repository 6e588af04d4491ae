-- needs: _applications_clean
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id
                               ORDER BY event_ts DESC, source_file DESC, line_no DESC) AS rn
  FROM _applications_clean) v
WHERE rn = 1
