-- needs: _applications_clean
SELECT application_id, source_file, line_no, failed_rules
FROM (
  SELECT application_id, source_file, line_no,
    list_filter([
      CASE WHEN NOT coalesce(amount_ok, FALSE) THEN 'amount' END,
      CASE WHEN NOT coalesce(flag_ok, FALSE) THEN 'review_flag' END,
      CASE WHEN NOT coalesce(risk_ok, FALSE) THEN 'risk_level' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM (
    SELECT *,
      CASE decision_status
        WHEN 'approved' THEN approved_amount = requested_amount
        WHEN 'rejected' THEN approved_amount = 0
        WHEN 'manual_review' THEN approved_amount >= 0 AND approved_amount <= requested_amount
      END AS amount_ok,
      CASE WHEN decision_status IN ('approved', 'rejected', 'manual_review')
        THEN employee_review_flag = (decision_status = 'manual_review') END AS flag_ok,
      risk_level = CASE WHEN credit_score >= 700 THEN 'low' WHEN credit_score >= 560 THEN 'medium'
                        WHEN credit_score IS NOT NULL THEN 'high' END AS risk_ok
    FROM _applications_clean) r) f
WHERE len(failed_rules) > 0
