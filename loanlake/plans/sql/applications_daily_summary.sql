-- needs: _applications_clean
SELECT event_date, region_code, product_type, risk_level, decision_status,
  count(*) AS applications_count,
  CAST(sum(requested_amount) AS BIGINT) AS requested_amount_sum,
  CAST(sum(approved_amount) AS BIGINT) AS approved_amount_sum,
  CASE WHEN count(credit_score) > 0 THEN CAST(sign(sum(credit_score)) * ((abs(CAST(sum(credit_score) AS HUGEINT)) * 200 + count(credit_score)) // (2 * count(credit_score))) AS DOUBLE) / 100 END AS avg_credit_score,
  CASE WHEN count(processing_time_sec) > 0 THEN CAST(sign(sum(processing_time_sec)) * ((abs(CAST(sum(processing_time_sec) AS HUGEINT)) * 200 + count(processing_time_sec)) // (2 * count(processing_time_sec))) AS DOUBLE) / 100 END AS avg_processing_time_sec,
  CASE WHEN count(r12) > 0 THEN CAST(sign(sum(r12)) * ((abs(sum(r12)) * 20000 + CAST(count(r12) AS HUGEINT) * 1000000000000) // (2 * CAST(count(r12) AS HUGEINT) * 1000000000000)) AS DOUBLE) / 10000 END AS avg_approval_rate_amount
FROM (SELECT *, CAST(CAST(approval_rate_amount AS DECIMAL(22,12)) * 1000000000000 AS HUGEINT) AS r12
      FROM _applications_clean) c
GROUP BY event_date, region_code, product_type, risk_level, decision_status
