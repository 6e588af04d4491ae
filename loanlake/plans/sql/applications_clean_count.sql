-- needs: _applications_clean
SELECT count(*) AS rows_count FROM _applications_clean
