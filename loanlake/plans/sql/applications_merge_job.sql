-- needs: _applications_clean
SELECT f.source_file, coalesce(ids_count, 0) AS ids_count, coalesce(inserted_count, 0) AS inserted_count,
       coalesce(replaced_count, 0) AS replaced_count, coalesce(kept_count, 0) AS kept_count,
       (sum(coalesce(inserted_count, 0)) OVER (ORDER BY f.source_file))::BIGINT AS table_rows
FROM (SELECT DISTINCT source_file FROM loan_applications) f
LEFT JOIN (
  SELECT source_file, count(*) AS ids_count, count(*) FILTER (best IS NULL) AS inserted_count,
         count(*) FILTER (event_ts >= best) AS replaced_count, count(*) FILTER (event_ts < best) AS kept_count
  FROM (SELECT *, max(event_ts) OVER (PARTITION BY application_id ORDER BY source_file
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
        FROM (SELECT application_id, source_file, max(event_ts) AS event_ts FROM _applications_clean GROUP BY ALL))
  GROUP BY source_file
) o USING (source_file)
