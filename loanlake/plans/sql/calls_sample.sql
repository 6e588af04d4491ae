-- needs: calls_keyed_load
SELECT * FROM calls_keyed_load ORDER BY call_id LIMIT 10
