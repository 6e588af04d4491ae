-- needs: _applications_clean
SELECT CAST(row_number() OVER (ORDER BY requested_amount_sum DESC, customer_id) AS INTEGER) AS rank_no,
  customer_id, requested_amount_sum, applications_count
FROM (SELECT customer_id, CAST(coalesce(sum(requested_amount), 0) AS BIGINT) AS requested_amount_sum,
             count(*) AS applications_count
      FROM _applications_clean WHERE customer_id IS NOT NULL GROUP BY customer_id) t
ORDER BY rank_no
LIMIT 100
