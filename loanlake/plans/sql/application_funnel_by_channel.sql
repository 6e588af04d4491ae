-- needs: _applications_clean
SELECT event_date, channel, applications_count, approved_count, rejected_count, manual_review_count,
  requested_amount_sum, approved_amount_sum,
  CASE WHEN requested_amount_sum > 0 THEN CAST(approved_amount_sum AS DOUBLE) / requested_amount_sum END
    AS approved_amount_share
FROM (
  SELECT event_date, channel,
    count(*) AS applications_count,
    CAST(sum(is_approved) AS BIGINT) AS approved_count,
    CAST(sum(is_rejected) AS BIGINT) AS rejected_count,
    CAST(sum(is_manual_review) AS BIGINT) AS manual_review_count,
    CAST(sum(requested_amount) AS BIGINT) AS requested_amount_sum,
    CAST(sum(approved_amount) AS BIGINT) AS approved_amount_sum
  FROM _applications_clean GROUP BY event_date, channel) s
