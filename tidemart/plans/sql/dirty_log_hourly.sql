-- Hourly landed records, tombstones and unparseable records.
WITH recs AS (
  SELECT seq, any_value(record_time) AS record_time, any_value(value) AS value FROM app_log GROUP BY seq
)
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)) AS dirty
FROM recs GROUP BY 1
