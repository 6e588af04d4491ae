-- needs: applications_daily_summary
SELECT decision_status, CAST(sum(applications_count) AS BIGINT) AS applications_count
FROM applications_daily_summary GROUP BY decision_status
