-- Two-second counts of users' first cart addition of the day.
WITH ev AS (
  SELECT seq, op, "after" AS a, TRY_CAST(source['ts_ms'] AS BIGINT) AS ts_ms,
         CASE WHEN regexp_full_match(trim("after"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("after"['sku_num']) AS BIGINT) END AS n_new,
         CASE WHEN regexp_full_match(trim("before"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("before"['sku_num']) AS BIGINT) END AS n_old
  FROM trade_changes WHERE source['table'] = 'cart_info'
), adds AS (
  SELECT seq, a['user_id'] AS user_id, ts_ms FROM ev
  WHERE ((op = 'c' AND n_new IS NOT NULL) OR (op = 'u' AND n_new IS NOT NULL AND n_old IS NOT NULL AND n_new >= n_old))
    AND a['user_id'] IS NOT NULL AND ts_ms IS NOT NULL
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, floor(ts_ms / 86400000) ORDER BY ts_ms, seq) AS rn
                 FROM adds) WHERE rn = 1
)
SELECT strftime(make_timestamp((ts_ms - ts_ms % 2000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts_ms - ts_ms % 2000 + 2000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp((ts_ms - ts_ms % 2000) * 1000), '%Y-%m-%d') AS cur_date, count(*) AS cart_add_uu_ct
FROM firsts GROUP BY ts_ms - ts_ms % 2000
