-- needs: _applications_clean
SELECT customer_id,
  count(*) AS applications_count,
  CAST(sum(is_approved) AS BIGINT) AS approved_count,
  CAST(sum(is_rejected) AS BIGINT) AS rejected_count,
  CAST(sum(is_manual_review) AS BIGINT) AS manual_review_count,
  CAST(sum(requested_amount) AS BIGINT) AS requested_amount_sum,
  CAST(sum(approved_amount) AS BIGINT) AS approved_amount_sum,
  min(event_ts) AS first_event_ts,
  max(event_ts) AS last_event_ts,
  count(DISTINCT product_type) AS products_count
FROM _applications_clean
GROUP BY customer_id
