-- Lines of orders cancelled before payment (1001 -> 1003), latest cancellation per order.
WITH line_ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts FROM trade_changes WHERE op = 'c'
), line_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t,
           CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts,
           row_number() OVER (PARTITION BY source['table'],
             CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                  THEN "after"['order_detail_id'] ELSE "after"['id'] END ORDER BY sts DESC, seq DESC) AS rn
    FROM line_ev WHERE source['table'] IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon'))
  WHERE rn = 1 AND k IS NOT NULL
), l AS (
  SELECT k AS id, a, sts,
         CASE WHEN regexp_full_match(a['create_time'], '[0-9]+') THEN make_timestamp(CAST(a['create_time'] AS BIGINT) * 1000)
              ELSE try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num
  FROM line_latest WHERE t = 'order_detail'
),
lines AS (
SELECT l.id, l.a['order_id'] AS order_id, o.a['user_id'] AS user_id, l.a['sku_id'] AS sku_id,
       l.a['sku_name'] AS sku_name, o.a['province_id'] AS province_id,
       act.a['activity_id'] AS activity_id, act.a['activity_rule_id'] AS activity_rule_id,
       cp.a['coupon_id'] AS coupon_id, strftime(l.create_time, '%Y-%m-%d') AS date_id, l.create_time,
       l.sku_num,
       CAST(l.sku_num AS DECIMAL(16,2)) * TRY_CAST(l.a['order_price'] AS DECIMAL(16,2)) AS split_original_amount,
       TRY_CAST(l.a['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(l.a['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
       TRY_CAST(l.a['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
       l.sts AS ts_ms
FROM l
JOIN line_latest o ON o.t = 'order_info' AND o.k = l.a['order_id']
LEFT JOIN line_latest act ON act.t = 'order_detail_activity' AND act.k = l.id
LEFT JOIN line_latest cp ON cp.t = 'order_detail_coupon' AND cp.k = l.id
),
cancels AS (
  SELECT * FROM (
    SELECT "after"['id'] AS order_id, CASE WHEN regexp_full_match("after"['operate_time'], '[0-9]+') THEN make_timestamp(CAST("after"['operate_time'] AS BIGINT) * 1000) ELSE try_strptime("after"['operate_time'], '%Y-%m-%d %H:%M:%S') END AS cancel_time,
           TRY_CAST(source['ts_ms'] AS BIGINT) AS cancel_ms,
           row_number() OVER (PARTITION BY "after"['id'] ORDER BY TRY_CAST(source['ts_ms'] AS BIGINT) DESC, seq DESC) AS rn
    FROM trade_changes
    WHERE source['table'] = 'order_info' AND op = 'u' AND "before"['order_status'] = '1001'
      AND "after"['order_status'] = '1003' AND "after"['id'] IS NOT NULL) WHERE rn = 1
)
SELECT l.id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.province_id, l.activity_id, l.activity_rule_id,
       l.coupon_id, strftime(c.cancel_time, '%Y-%m-%d') AS date_id, c.cancel_time, l.sku_num,
       l.split_original_amount, l.split_activity_amount, l.split_coupon_amount, l.split_total_amount,
       c.cancel_ms AS ts_ms
FROM lines l JOIN cancels c ON l.order_id = c.order_id
