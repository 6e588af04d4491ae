-- needs: calls_keyed_load
SELECT call_id, call_status, client_response, failed_rules FROM (
  SELECT call_id, call_status, client_response,
    list_filter([
      CASE WHEN NOT coalesce(duration_ok, FALSE) THEN 'duration' END,
      CASE WHEN NOT coalesce(follow_ok, FALSE) THEN 'follow_up' END,
      CASE WHEN NOT coalesce(response_ok, FALSE) THEN 'response' END,
      CASE WHEN NOT coalesce(call_status IN ('answered', 'missed', 'busy', 'failed'), FALSE) THEN 'status' END],
      lambda x: x IS NOT NULL) AS failed_rules
  FROM (
    SELECT *,
      CASE WHEN call_status = 'answered'
             THEN client_response IN ('interested', 'not_interested', 'callback', 'no_answer', 'wrong_number')
           WHEN call_status IS NOT NULL THEN client_response = 'no_answer' END AS response_ok,
      CASE WHEN call_status = 'answered' THEN duration_sec BETWEEN 20 AND 900
           WHEN call_status IS NOT NULL THEN duration_sec BETWEEN 0 AND 25 END AS duration_ok,
      follow_up_required = (client_response IN ('interested', 'callback')) AS follow_ok
    FROM calls_keyed_load) r) f
WHERE len(failed_rules) > 0
