-- needs: calls_keyed_load
SELECT client_id, call_id AS last_call_id, call_ts AS last_call_ts, campaign_type, client_response, calls_count
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY client_id ORDER BY call_ts DESC NULLS LAST, call_id DESC) AS rn,
    count(*) OVER (PARTITION BY client_id) AS calls_count
  FROM (SELECT *, CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS call_ts
        FROM calls_keyed_load WHERE client_id IS NOT NULL) c) w
WHERE rn = 1 AND call_ts IS NOT NULL AND follow_up_required
