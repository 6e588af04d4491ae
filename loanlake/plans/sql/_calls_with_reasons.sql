-- needs: _calls_typed_text
SELECT t.*,
  CASE WHEN t.call_id IS NULL THEN 'null_key'
       WHEN k.n > 1 THEN 'repeated_key'
       WHEN NOT coalesce(t.duration_text IS NULL OR t.duration_text = '' OR t.duration_sec BETWEEN 0 AND 4294967295, FALSE)
         THEN 'bad_duration' END AS reason
FROM _calls_typed_text t
LEFT JOIN (SELECT call_id, count(*) AS n FROM _calls_typed_text WHERE call_id IS NOT NULL GROUP BY call_id) k
  ON t.call_id = k.call_id
