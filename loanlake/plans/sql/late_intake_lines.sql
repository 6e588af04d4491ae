-- needs: _applications_clean
SELECT landing_date, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS lines_count
FROM (
  SELECT landing_date, date_diff('day', event_date, landing_date) AS lag_days
  FROM (SELECT event_date,
               TRY_CAST(nullif(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)
                 AS landing_date
        FROM _applications_clean) c) l
WHERE lag_days > 0
GROUP BY landing_date, lag_days
