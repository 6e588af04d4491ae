-- needs: _applications_clean
SELECT event_month, region_code, product_type,
  count(*) AS applications_count,
  CAST(sum(is_approved) AS BIGINT) AS approved_count,
  CAST(sum(is_rejected) AS BIGINT) AS rejected_count,
  CAST(sum(is_manual_review) AS BIGINT) AS manual_review_count,
  CAST(sum(requested_amount) AS BIGINT) AS requested_amount_sum,
  CAST(sum(approved_amount) AS BIGINT) AS approved_amount_sum,
  CASE WHEN count(credit_score) > 0 THEN CAST(sign(sum(credit_score)) * ((abs(CAST(sum(credit_score) AS HUGEINT)) * 200 + count(credit_score)) // (2 * count(credit_score))) AS DOUBLE) / 100 END AS avg_credit_score
FROM _applications_clean
GROUP BY event_month, region_code, product_type
