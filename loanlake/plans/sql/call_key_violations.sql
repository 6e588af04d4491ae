-- needs: _calls_with_reasons
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response, duration_sec, follow_up_required, duration_text, export_file, line_no, reason
FROM _calls_with_reasons WHERE reason IS NOT NULL
