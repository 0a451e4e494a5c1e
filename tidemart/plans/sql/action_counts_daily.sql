-- Daily action counts by action type, dated by each action's own time.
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

, acts AS (
  SELECT mid, unnest(json_extract(value, '$.actions[*]')) AS a
  FROM objs WHERE NOT has_start AND json_type(value, '$.actions') = 'ARRAY'
)
SELECT strftime(make_timestamp(TRY_CAST(json_extract_string(a, '$.ts') AS BIGINT) * 1000), '%Y-%m-%d') AS cur_date,
       json_extract_string(a, '$.action_id') AS action_id, count(*) AS actions, count(DISTINCT mid) AS devices
FROM acts GROUP BY 1, 2
