-- Order lines joined to order, activity and coupon inserts within 10 s of the line's change time.
WITH ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts FROM trade_changes WHERE op = 'c'
), latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t,
           CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts,
           row_number() OVER (PARTITION BY source['table'],
             CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                  THEN "after"['order_detail_id'] ELSE "after"['id'] END ORDER BY sts DESC, seq DESC) AS rn
    FROM ev WHERE source['table'] IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon'))
  WHERE rn = 1 AND k IS NOT NULL
), l AS (
  SELECT k AS id, a, sts,
         CASE WHEN regexp_full_match(a['create_time'], '[0-9]+') THEN make_timestamp(CAST(a['create_time'] AS BIGINT) * 1000)
              ELSE try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num
  FROM latest WHERE t = 'order_detail'
)
, cand AS (
  SELECT source['table'] AS t,
         CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
              THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts, seq
  FROM ev WHERE source['table'] IN ('order_info', 'order_detail_activity', 'order_detail_coupon')
), o AS (
  SELECT * FROM (SELECT l.id, c.a, row_number() OVER (PARTITION BY l.id ORDER BY c.sts DESC, c.seq DESC) AS rn
                 FROM l JOIN cand c ON c.t = 'order_info' AND c.k = l.a['order_id'] AND abs(c.sts - l.sts) <= 10000)
  WHERE rn = 1
), act AS (
  SELECT * FROM (SELECT l.id, c.a, row_number() OVER (PARTITION BY l.id ORDER BY c.sts DESC, c.seq DESC) AS rn
                 FROM l JOIN cand c ON c.t = 'order_detail_activity' AND c.k = l.id AND abs(c.sts - l.sts) <= 10000)
  WHERE rn = 1
), cp AS (
  SELECT * FROM (SELECT l.id, c.a, row_number() OVER (PARTITION BY l.id ORDER BY c.sts DESC, c.seq DESC) AS rn
                 FROM l JOIN cand c ON c.t = 'order_detail_coupon' AND c.k = l.id AND abs(c.sts - l.sts) <= 10000)
  WHERE rn = 1
)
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
JOIN o ON o.id = l.id
LEFT JOIN act ON act.id = l.id
LEFT JOIN cp ON cp.id = l.id
