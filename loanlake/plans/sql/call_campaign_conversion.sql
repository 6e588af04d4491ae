-- needs: calls_keyed_load
SELECT campaign_type, region_code, calls_count, answered_count, follow_up_count,
  CASE WHEN answered_count > 0 THEN CAST(follow_up_count AS DOUBLE) / answered_count END AS follow_up_rate
FROM (
  SELECT campaign_type, region_code, count(*) AS calls_count,
    count(*) FILTER (WHERE call_status = 'answered') AS answered_count,
    count(*) FILTER (WHERE call_status = 'answered' AND follow_up_required) AS follow_up_count
  FROM calls_keyed_load GROUP BY campaign_type, region_code) s
