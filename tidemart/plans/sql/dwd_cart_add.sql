-- Cart additions: inserts, and non-decreasing quantity updates as the increase.
WITH ev AS (
  SELECT seq, op, "after" AS a, "before" AS b, TRY_CAST(source['ts_ms'] AS BIGINT) AS ts_ms,
         CASE WHEN regexp_full_match(trim("after"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("after"['sku_num']) AS BIGINT) END AS n_new,
         CASE WHEN regexp_full_match(trim("before"['sku_num']), '[+-]?[0-9]+') THEN CAST(trim("before"['sku_num']) AS BIGINT) END AS n_old
  FROM trade_changes WHERE source['table'] = 'cart_info'
)
SELECT seq, a['id'] AS id, a['user_id'] AS user_id, a['sku_id'] AS sku_id,
       CASE WHEN op = 'c' THEN n_new ELSE n_new - n_old END AS sku_num, ts_ms
FROM ev
WHERE (op = 'c' AND n_new IS NOT NULL) OR (op = 'u' AND n_new IS NOT NULL AND n_old IS NOT NULL AND n_new >= n_old)
