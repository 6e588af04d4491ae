-- needs: calls_keyed_load
SELECT region_code, campaign_type, count(*) AS calls_count,
  CASE WHEN count(duration_sec) > 0 THEN CAST(sum(duration_sec) AS DOUBLE) / count(duration_sec) END
    AS avg_duration_sec
FROM calls_keyed_load GROUP BY region_code, campaign_type
