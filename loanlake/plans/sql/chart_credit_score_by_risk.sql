-- needs: applications_daily_summary
SELECT risk_level,
  CASE WHEN count(avg_credit_score) > 0
    THEN CAST(sum(CAST(avg_credit_score AS DECIMAL(12,2))) AS DOUBLE) / count(avg_credit_score) END
    AS avg_credit_score
FROM applications_daily_summary GROUP BY risk_level
