-- needs: _calls_typed_text
SELECT * EXCLUDE (duration_text) FROM _calls_typed_text
