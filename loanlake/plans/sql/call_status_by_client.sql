-- needs: calls_keyed_load
SELECT client_id, count(*) AS calls_count,
  count(*) FILTER (WHERE call_status = 'answered') AS answered_count,
  count(*) FILTER (WHERE call_status = 'missed') AS missed_count,
  count(*) FILTER (WHERE call_status = 'busy') AS busy_count,
  count(*) FILTER (WHERE call_status = 'failed') AS failed_count,
  CAST(sum(duration_sec) AS BIGINT) AS duration_sum
FROM calls_keyed_load GROUP BY client_id
