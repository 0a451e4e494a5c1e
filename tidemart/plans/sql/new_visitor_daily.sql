-- Daily devices, devices sending the new flag, and devices still new after the repair.
WITH recs AS (
  SELECT seq, any_value(record_time) AS record_time, any_value(value) AS value
  FROM app_log WHERE value IS NOT NULL GROUP BY seq
), parsed AS (
  SELECT seq, record_time, value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM recs
), objs AS (
  SELECT seq, record_time, value,
         TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts,
         json_extract_string(value, '$.common.mid') AS mid,
         json_extract_string(value, '$.common.uid') AS uid,
         json_extract_string(value, '$.common.is_new') AS sent_is_new,
         json_extract_string(value, '$.common.vc') AS vc,
         json_extract_string(value, '$.common.ch') AS ch,
         json_extract_string(value, '$.common.ar') AS ar,
         coalesce(json_type(value, '$.start') = 'OBJECT', false) AS has_start,
         json_extract_string(value, '$.page.page_id') AS page_id,
         json_extract_string(value, '$.page.last_page_id') AS last_page_id,
         coalesce(TRY_CAST(json_extract_string(value, '$.page.during_time') AS BIGINT), 0) AS during_ms
  FROM parsed WHERE is_obj
)

, first_rec AS (
  SELECT mid, ts, sent_is_new FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS rn
    FROM objs WHERE mid IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
), anchors AS (
  SELECT mid, CASE WHEN sent_is_new = '1' THEN floor(ts / 86400000) ELSE floor(ts / 86400000) - 1 END AS anchor_day
  FROM first_rec
), recs2 AS (
  SELECT o.*, CASE WHEN o.sent_is_new = '1' AND floor(o.ts / 86400000) <> a.anchor_day THEN '0'
                   ELSE o.sent_is_new END AS is_new
  FROM objs o JOIN anchors a ON o.mid = a.mid WHERE o.ts IS NOT NULL
)
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS cur_date, count(DISTINCT mid) AS devices,
       count(DISTINCT mid) FILTER (WHERE sent_is_new = '1') AS sent_new,
       count(DISTINCT mid) FILTER (WHERE is_new = '1') AS repaired_new
FROM recs2 GROUP BY 1
