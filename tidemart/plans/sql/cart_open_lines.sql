-- Cart lines whose latest change leaves them neither deleted nor ordered.
WITH ev AS (
  SELECT op, "after" AS a, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts, seq,
         (CASE WHEN op = 'd' THEN "before" ELSE "after" END)['id'] AS id
  FROM trade_changes WHERE source['table'] = 'cart_info' AND op IN ('c', 'u', 'r', 'd')
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sts DESC, seq DESC) AS rn
                 FROM ev WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, a['user_id'] AS user_id, a['sku_id'] AS sku_id, CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num,
       make_timestamp(sts * 1000) AS last_change_time
FROM last WHERE op <> 'd' AND a['is_ordered'] = '0'
