-- needs: calls_keyed_load
SELECT count(*) AS row_count FROM calls_keyed_load
