SELECT 'application_id' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE application_id IS NULL) AS null_count,
  count(*) FILTER (WHERE application_id = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'event_time' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE event_time IS NULL) AS null_count,
  count(*) FILTER (WHERE event_time = '') AS empty_count,
  count(*) FILTER (WHERE event_time <> '' AND (CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'customer_id' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
  count(*) FILTER (WHERE customer_id = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'region_code' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE region_code IS NULL) AS null_count,
  count(*) FILTER (WHERE region_code = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'product_type' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE product_type IS NULL) AS null_count,
  count(*) FILTER (WHERE product_type = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'requested_amount' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE requested_amount IS NULL) AS null_count,
  count(*) FILTER (WHERE requested_amount = '') AS empty_count,
  count(*) FILTER (WHERE requested_amount <> '' AND CASE WHEN regexp_full_match(requested_amount, '-?[0-9]+') THEN TRY_CAST(requested_amount AS INTEGER) END IS NULL) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'term_months' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE term_months IS NULL) AS null_count,
  count(*) FILTER (WHERE term_months = '') AS empty_count,
  count(*) FILTER (WHERE term_months <> '' AND CASE WHEN regexp_full_match(term_months, '-?[0-9]+') THEN TRY_CAST(term_months AS INTEGER) END IS NULL) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'credit_score' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE credit_score IS NULL) AS null_count,
  count(*) FILTER (WHERE credit_score = '') AS empty_count,
  count(*) FILTER (WHERE credit_score <> '' AND CASE WHEN regexp_full_match(credit_score, '-?[0-9]+') THEN TRY_CAST(credit_score AS INTEGER) END IS NULL) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'risk_level' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE risk_level IS NULL) AS null_count,
  count(*) FILTER (WHERE risk_level = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'decision_status' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE decision_status IS NULL) AS null_count,
  count(*) FILTER (WHERE decision_status = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'approved_amount' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE approved_amount IS NULL) AS null_count,
  count(*) FILTER (WHERE approved_amount = '') AS empty_count,
  count(*) FILTER (WHERE approved_amount <> '' AND CASE WHEN regexp_full_match(approved_amount, '-?[0-9]+') THEN TRY_CAST(approved_amount AS INTEGER) END IS NULL) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'channel' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE channel IS NULL) AS null_count,
  count(*) FILTER (WHERE channel = '') AS empty_count,
  count(*) FILTER (WHERE FALSE) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'employee_review_flag' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE employee_review_flag IS NULL) AS null_count,
  count(*) FILTER (WHERE employee_review_flag = '') AS empty_count,
  count(*) FILTER (WHERE employee_review_flag <> '' AND lower(employee_review_flag) NOT IN ('true', 'false')) AS invalid_count
FROM loan_applications
UNION ALL
SELECT 'processing_time_sec' AS field_name, count(*) AS rows_count,
  count(*) FILTER (WHERE processing_time_sec IS NULL) AS null_count,
  count(*) FILTER (WHERE processing_time_sec = '') AS empty_count,
  count(*) FILTER (WHERE processing_time_sec <> '' AND CASE WHEN regexp_full_match(processing_time_sec, '-?[0-9]+') THEN TRY_CAST(processing_time_sec AS INTEGER) END IS NULL) AS invalid_count
FROM loan_applications
