-- needs: dashboard_selection_rows
SELECT filter_id, decision_status, CAST(sum(applications_count) AS BIGINT) AS applications_count
FROM dashboard_selection_rows GROUP BY filter_id, decision_status
