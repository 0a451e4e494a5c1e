-- Ten-second counts of first home and first product-detail visits of the day.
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
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, page_id, floor(ts / 86400000) ORDER BY ts, seq) AS rn
    FROM objs WHERE NOT has_start AND ts IS NOT NULL AND mid IS NOT NULL AND page_id IN ('home', 'good_detail'))
  WHERE rn = 1
)
SELECT strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts - ts % 10000) * 1000), '%Y-%m-%d') AS cur_date,
       count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
       count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct
FROM firsts GROUP BY ts - ts % 10000
