-- needs: calls_by_region_campaign
SELECT * FROM calls_by_region_campaign
ORDER BY calls_count DESC, region_code NULLS FIRST, campaign_type NULLS FIRST
LIMIT 20
