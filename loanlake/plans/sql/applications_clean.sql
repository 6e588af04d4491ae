-- needs: _applications_clean
SELECT * EXCLUDE (source_file, line_no) FROM _applications_clean
