-- needs: calls_typed
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY export_file DESC, line_no DESC) AS rn
  FROM calls_typed WHERE call_id IS NOT NULL) v
WHERE rn = 1
