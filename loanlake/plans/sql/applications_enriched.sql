-- needs: _applications_enriched
SELECT * EXCLUDE (source_file, line_no) FROM _applications_enriched
