-- needs: application_latest_version
SELECT application_id, customer_id, event_ts,
       count(*) OVER day AS applications_24h, (sum(requested_amount) OVER day)::BIGINT AS requested_amount_24h,
       count(*) OVER week AS applications_7d, (sum(requested_amount) OVER week)::BIGINT AS requested_amount_7d
FROM application_latest_version
WHERE customer_id IS NOT NULL
-- Times are whole seconds: an application exactly 24 hours older lies outside.
WINDOW day AS (PARTITION BY customer_id ORDER BY event_ts RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW),
       week AS (PARTITION BY customer_id ORDER BY event_ts RANGE BETWEEN INTERVAL 604799 SECONDS PRECEDING AND CURRENT ROW)
