-- First logins of the day and returning users in arrival order, late logins left out.
WITH recs AS (
  SELECT seq, any_value(record_time) AS record_time, any_value(value) AS value
  FROM app_log WHERE value IS NOT NULL GROUP BY seq
), parsed AS (
  SELECT seq, record_time, value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM recs
), objs AS (
  SELECT seq, record_time,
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
, pages AS (
  SELECT *, floor(ts / 86400000) AS day,
         max(ts) OVER (ORDER BY record_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM objs WHERE NOT has_start AND ts IS NOT NULL
), logins AS (
  SELECT *, max(day) OVER (PARTITION BY uid ORDER BY record_time, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_day
  FROM pages WHERE coalesce(uid, '') <> '' AND (last_page_id = 'login' OR coalesce(last_page_id, '') = '')
)
SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d') AS cur_date,
       count(*) FILTER (WHERE prev_day IS NOT NULL AND day - prev_day >= 8) AS back_ct, count(*) AS uu_ct
FROM logins WHERE coalesce(day > prev_day, true) AND NOT coalesce(ts - ts % 10000 + 10000 <= watermark, false)
GROUP BY ts - ts % 10000
