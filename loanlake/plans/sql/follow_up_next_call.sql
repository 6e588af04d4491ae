-- needs: calls_keyed_load
SELECT call_id, client_id, campaign_type, call_ts, next_call_id, next_call_ts, next_call_status, next_client_response,
       date_diff('second', call_ts, next_call_ts) AS wait_sec
FROM (
  SELECT *, lead(call_id) OVER w AS next_call_id, lead(call_ts) OVER w AS next_call_ts,
         lead(call_status) OVER w AS next_call_status, lead(client_response) OVER w AS next_client_response
  FROM (SELECT *, CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS call_ts
        FROM calls_keyed_load)
  WHERE client_id IS NOT NULL AND call_ts IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY call_ts, call_id)
)
WHERE follow_up_required
