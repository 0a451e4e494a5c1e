-- Per device and day: views, sessions, time spent, first page, first and last time.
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
SELECT mid, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS cur_date, count(*) AS pv_ct,
       count(*) FILTER (WHERE coalesce(last_page_id, '') = '') AS sv_ct, sum(during_ms)::BIGINT AS dur_sum,
       arg_min(page_id, (ts, seq)) AS first_page_id, min(ts) AS first_ts, max(ts) AS last_ts
FROM objs WHERE NOT has_start AND ts IS NOT NULL AND mid IS NOT NULL
GROUP BY 1, 2
