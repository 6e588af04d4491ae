-- needs: _calls_with_reasons
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response, duration_sec, follow_up_required
FROM _calls_with_reasons WHERE reason IS NULL
