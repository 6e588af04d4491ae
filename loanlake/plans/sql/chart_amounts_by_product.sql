-- needs: applications_monthly_summary
SELECT product_type, CAST(sum(requested_amount_sum) AS BIGINT) AS requested_amount_sum,
  CAST(sum(approved_amount_sum) AS BIGINT) AS approved_amount_sum
FROM applications_monthly_summary GROUP BY product_type
