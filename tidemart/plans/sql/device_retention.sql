-- Per day of first visit and days since: devices that came back.
WITH recs AS (
  SELECT seq, any_value(value) AS value FROM app_log WHERE value IS NOT NULL GROUP BY seq
), objs AS (
  SELECT TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts, json_extract_string(value, '$.common.mid') AS mid
  FROM recs WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
    AND NOT coalesce(json_type(value, '$.start') = 'OBJECT', false) END
), visits AS (
  SELECT DISTINCT mid, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM objs WHERE ts IS NOT NULL AND mid IS NOT NULL
), firsts AS (
  SELECT mid, min(day) AS cohort FROM visits GROUP BY mid
), sizes AS (
  SELECT cohort, count(*) AS devices FROM firsts GROUP BY cohort
)
SELECT strftime(f.cohort, '%Y-%m-%d') AS cohort_date, (v.day - f.cohort)::INT AS days_after,
       any_value(s.devices) AS cohort_devices, count(*) AS devices, count(*) / any_value(s.devices) AS retention
FROM visits v JOIN firsts f USING (mid) JOIN sizes s ON s.cohort = f.cohort GROUP BY f.cohort, v.day
