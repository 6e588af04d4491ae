-- needs: applications_daily_summary
SELECT event_date, decision_status, CAST(sum(applications_count) AS BIGINT) AS applications_count
FROM applications_daily_summary GROUP BY event_date, decision_status
