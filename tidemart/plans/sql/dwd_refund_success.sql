-- Paid refunds: latest refund payment 1602 with the approved request and refunded order.
WITH latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t, "after"['id'] AS k, "after" AS a, ts_ms, seq,
           row_number() OVER (PARTITION BY source['table'], "after"['id'] ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM trade_changes
    WHERE op IN ('r', 'u') AND source['table'] IN ('refund_payment', 'order_refund_info', 'order_info')
      AND "after"['id'] IS NOT NULL) WHERE rn = 1
), pays AS (SELECT * FROM latest WHERE t = 'refund_payment' AND a['refund_status'] = '1602'),
reqs AS (SELECT * FROM latest WHERE t = 'order_refund_info' AND a['refund_status'] = '0705'),
ords AS (SELECT * FROM latest WHERE t = 'order_info' AND a['order_status'] = '1006'),
matched AS (
  SELECT p.k AS id, p.a AS pa, p.ts_ms, r.a AS ra,
         row_number() OVER (PARTITION BY p.k ORDER BY r.ts_ms DESC, r.seq DESC) AS rn
  FROM pays p JOIN reqs r ON p.a['order_id'] = r.a['order_id'] AND p.a['sku_id'] = r.a['sku_id']
)
SELECT m.id, o.a['user_id'] AS user_id, m.pa['order_id'] AS order_id, m.pa['sku_id'] AS sku_id,
       o.a['province_id'] AS province_id, m.pa['payment_type'] AS payment_type_code,
       strftime(CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d') AS date_id, CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END AS callback_time,
       CASE WHEN regexp_full_match(trim(m.ra['refund_num']), '[+-]?[0-9]+') THEN CAST(trim(m.ra['refund_num']) AS BIGINT) END AS refund_num, TRY_CAST(m.pa['total_amount'] AS DECIMAL(16,2)) AS refund_amount,
       m.ts_ms
FROM matched m JOIN ords o ON o.k = m.pa['order_id']
WHERE m.rn = 1
