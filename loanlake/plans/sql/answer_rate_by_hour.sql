-- needs: calls_keyed_load
SELECT region_code, CAST(hour(call_ts) AS INTEGER) AS hour_of_day, count(*) AS calls_count,
  count(*) FILTER (WHERE call_status = 'answered') AS answered_count,
  CAST(count(*) FILTER (WHERE call_status = 'answered') AS DOUBLE) / count(*) AS answer_rate
FROM (SELECT *, CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS call_ts FROM calls_keyed_load) c
WHERE call_ts IS NOT NULL
GROUP BY region_code, hour(call_ts)
