-- The 14 intake fields typed permissively, with file and line.
SELECT
  nullif(application_id, '') AS application_id,
  nullif(event_time, '') AS event_time,
  nullif(customer_id, '') AS customer_id,
  nullif(region_code, '') AS region_code,
  nullif(product_type, '') AS product_type,
  CASE WHEN regexp_full_match(requested_amount, '-?[0-9]+') THEN TRY_CAST(requested_amount AS INTEGER) END AS requested_amount,
  CASE WHEN regexp_full_match(term_months, '-?[0-9]+') THEN TRY_CAST(term_months AS INTEGER) END AS term_months,
  CASE WHEN regexp_full_match(credit_score, '-?[0-9]+') THEN TRY_CAST(credit_score AS INTEGER) END AS credit_score,
  nullif(risk_level, '') AS risk_level,
  nullif(decision_status, '') AS decision_status,
  CASE WHEN regexp_full_match(approved_amount, '-?[0-9]+') THEN TRY_CAST(approved_amount AS INTEGER) END AS approved_amount,
  nullif(channel, '') AS channel,
  CASE lower(employee_review_flag) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS employee_review_flag,
  CASE WHEN regexp_full_match(processing_time_sec, '-?[0-9]+') THEN TRY_CAST(processing_time_sec AS INTEGER) END AS processing_time_sec,
  source_file,
  line_no
FROM loan_applications
