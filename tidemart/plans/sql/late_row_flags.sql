-- Pages a zero-delay watermark would drop: the largest earlier-arrived ts closes their window.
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
, pages AS (SELECT * FROM objs WHERE NOT has_start AND ts IS NOT NULL)
SELECT seq, ts, ts - ts % 10000 + 10000 AS window_end, watermark,
       coalesce(watermark IS NOT NULL AND ts - ts % 10000 + 10000 <= watermark, false) AS late
FROM (SELECT *, max(ts) OVER (ORDER BY record_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM pages)
