-- Typed call rows plus the raw duration text.
SELECT
  nullif(call_id, '') AS call_id,
  nullif(call_time, '') AS call_time,
  nullif(client_id, '') AS client_id,
  nullif(region_code, '') AS region_code,
  nullif(campaign_type, '') AS campaign_type,
  nullif(call_status, '') AS call_status,
  nullif(client_response, '') AS client_response,
  CASE WHEN regexp_full_match(duration_sec, '-?[0-9]+') THEN TRY_CAST(duration_sec AS BIGINT) END AS duration_sec,
  CASE lower(follow_up_required) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS follow_up_required,
  export_file,
  line_no,
  duration_sec AS duration_text
FROM call_records
