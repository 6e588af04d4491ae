-- needs: _applications_clean
SELECT r.application_id, r.rows_count, d.distinct_rows, r.files_count, r.first_event_ts, r.last_event_ts
FROM (SELECT application_id, count(*) AS rows_count, count(DISTINCT source_file) AS files_count,
             min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
      FROM _applications_clean GROUP BY application_id HAVING count(*) >= 2) r
JOIN (SELECT application_id, count(*) AS distinct_rows
      FROM (SELECT DISTINCT application_id, event_time, customer_id, region_code, product_type,
                   requested_amount, term_months, credit_score, risk_level, decision_status,
                   approved_amount, channel, employee_review_flag, processing_time_sec
            FROM _applications_clean) v
      GROUP BY application_id) d ON r.application_id = d.application_id
