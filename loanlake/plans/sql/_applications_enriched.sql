-- needs: applications_typed_read
-- Typed rows with the strictly parsed time, its date and month, decision flags and ratio.
SELECT application_id, event_time, customer_id, region_code, product_type, requested_amount,
  term_months, credit_score, risk_level, decision_status, approved_amount, channel,
  employee_review_flag, processing_time_sec,
  event_ts,
  CAST(event_ts AS DATE) AS event_date,
  strftime(event_ts, '%Y-%m') AS event_month,
  CASE WHEN decision_status = 'approved' THEN 1 ELSE 0 END AS is_approved,
  CASE WHEN decision_status = 'rejected' THEN 1 ELSE 0 END AS is_rejected,
  CASE WHEN decision_status = 'manual_review' THEN 1 ELSE 0 END AS is_manual_review,
  CASE WHEN requested_amount > 0 THEN CAST(approved_amount AS DOUBLE) / requested_amount ELSE 0.0 END
    AS approval_rate_amount,
  source_file,
  line_no
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_ts
      FROM applications_typed_read) t
