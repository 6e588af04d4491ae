-- needs: applications_daily_summary
SELECT f.filter_id, d.*
FROM applications_daily_summary d, dashboard_filters f
WHERE (f.regions IS NULL OR len(f.regions) = 0 OR (d.region_code IS NOT NULL AND list_contains(f.regions, d.region_code))) AND
  (f.products IS NULL OR len(f.products) = 0 OR (d.product_type IS NOT NULL AND list_contains(f.products, d.product_type))) AND
  (f.risks IS NULL OR len(f.risks) = 0 OR (d.risk_level IS NOT NULL AND list_contains(f.risks, d.risk_level))) AND
  (f.decisions IS NULL OR len(f.decisions) = 0 OR (d.decision_status IS NOT NULL AND list_contains(f.decisions, d.decision_status))) AND
  (f.date_from IS NULL OR d.event_date >= f.date_from) AND
  (f.date_to IS NULL OR d.event_date <= f.date_to)
