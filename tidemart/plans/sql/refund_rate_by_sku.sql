-- Per SKU: quantity ordered, quantity refunded and their ratio.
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
rs_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t, "after"['id'] AS k, "after" AS a, ts_ms, seq,
           row_number() OVER (PARTITION BY source['table'], "after"['id'] ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM trade_changes
    WHERE op IN ('r', 'u') AND source['table'] IN ('refund_payment', 'order_refund_info', 'order_info')
      AND "after"['id'] IS NOT NULL) WHERE rn = 1
), pays AS (SELECT * FROM rs_latest WHERE t = 'refund_payment' AND a['refund_status'] = '1602'),
reqs AS (SELECT * FROM rs_latest WHERE t = 'order_refund_info' AND a['refund_status'] = '0705'),
ords AS (SELECT * FROM rs_latest WHERE t = 'order_info' AND a['order_status'] = '1006'),
matched AS (
  SELECT p.k AS id, p.a AS pa, p.ts_ms, r.a AS ra,
         row_number() OVER (PARTITION BY p.k ORDER BY r.ts_ms DESC, r.seq DESC) AS rn
  FROM pays p JOIN reqs r ON p.a['order_id'] = r.a['order_id'] AND p.a['sku_id'] = r.a['sku_id']
),
refunds AS (
SELECT m.id, o.a['user_id'] AS user_id, m.pa['order_id'] AS order_id, m.pa['sku_id'] AS sku_id,
       o.a['province_id'] AS province_id, m.pa['payment_type'] AS payment_type_code,
       strftime(CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d') AS date_id, CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END AS callback_time,
       CASE WHEN regexp_full_match(trim(m.ra['refund_num']), '[+-]?[0-9]+') THEN CAST(trim(m.ra['refund_num']) AS BIGINT) END AS refund_num, TRY_CAST(m.pa['total_amount'] AS DECIMAL(16,2)) AS refund_amount,
       m.ts_ms
FROM matched m JOIN ords o ON o.k = m.pa['order_id']
WHERE m.rn = 1
),
o AS (SELECT sku_id, sum(sku_num) AS n FROM lines WHERE sku_id IS NOT NULL GROUP BY 1),
r AS (SELECT sku_id, sum(refund_num) AS n FROM refunds WHERE sku_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.sku_id, r.sku_id) AS sku_id, coalesce(o.n, 0)::BIGINT AS ordered_num,
       coalesce(r.n, 0)::BIGINT AS refunded_num,
       CASE WHEN coalesce(o.n, 0) <> 0 THEN coalesce(r.n, 0)::DOUBLE / o.n::DOUBLE END AS refund_rate
FROM o FULL JOIN r ON o.sku_id = r.sku_id
