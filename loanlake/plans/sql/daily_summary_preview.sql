-- needs: applications_daily_summary
SELECT * FROM applications_daily_summary
ORDER BY event_date NULLS FIRST, region_code NULLS FIRST, product_type NULLS FIRST,
  risk_level NULLS FIRST, decision_status NULLS FIRST
LIMIT 20
