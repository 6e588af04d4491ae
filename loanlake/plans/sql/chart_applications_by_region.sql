-- needs: applications_daily_summary
SELECT region_code, risk_level, CAST(sum(applications_count) AS BIGINT) AS applications_count
FROM applications_daily_summary GROUP BY region_code, risk_level
