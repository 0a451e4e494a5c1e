-- First cart additions of the day in arrival order, late rows left out (they still move the date).
WITH ev AS (
  SELECT seq, op, "after" AS a, ts_ms AS capture_ms, TRY_CAST(source['ts_ms'] AS BIGINT) AS ts_ms,
         CASE WHEN regexp_full_match(trim("after"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("after"['sku_num']) AS BIGINT) END AS n_new,
         CASE WHEN regexp_full_match(trim("before"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("before"['sku_num']) AS BIGINT) END AS n_old
  FROM trade_changes WHERE source['table'] = 'cart_info'
), adds AS (
  SELECT seq, capture_ms, a['user_id'] AS user_id, ts_ms, floor(ts_ms / 86400000) AS day FROM ev
  WHERE ((op = 'c' AND n_new IS NOT NULL) OR (op = 'u' AND n_new IS NOT NULL AND n_old IS NOT NULL AND n_new >= n_old))
    AND a['user_id'] IS NOT NULL AND ts_ms IS NOT NULL
), marked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY capture_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         coalesce(day > max(day) OVER (PARTITION BY user_id ORDER BY capture_ms, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS counts
  FROM adds
)
SELECT strftime(make_timestamp((ts_ms - ts_ms % 2000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts_ms - ts_ms % 2000 + 2000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts_ms - ts_ms % 2000) * 1000), '%Y-%m-%d') AS cur_date, count(*) AS cart_add_uu_ct
FROM marked WHERE counts AND NOT coalesce(ts_ms - ts_ms % 2000 + 2000 <= watermark, false)
GROUP BY ts_ms - ts_ms % 2000
