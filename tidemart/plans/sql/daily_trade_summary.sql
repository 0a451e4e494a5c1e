-- Daily orders placed, paid, cancelled and refunded amounts.
WITH lines_ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts FROM trade_changes WHERE op = 'c'
), lines_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t,
           CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts,
           row_number() OVER (PARTITION BY source['table'],
             CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                  THEN "after"['order_detail_id'] ELSE "after"['id'] END ORDER BY sts DESC, seq DESC) AS rn
    FROM lines_ev WHERE source['table'] IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon'))
  WHERE rn = 1 AND k IS NOT NULL
), lines_l AS (
  SELECT k AS id, a, sts,
         CASE WHEN regexp_full_match(a['create_time'], '[0-9]+') THEN make_timestamp(CAST(a['create_time'] AS BIGINT) * 1000)
              ELSE try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num
  FROM lines_latest WHERE t = 'order_detail'
),
lines AS (
SELECT lines_l.id, lines_l.a['order_id'] AS order_id, o.a['user_id'] AS user_id, lines_l.a['sku_id'] AS sku_id,
       lines_l.a['sku_name'] AS sku_name, o.a['province_id'] AS province_id,
       act.a['activity_id'] AS activity_id, act.a['activity_rule_id'] AS activity_rule_id,
       cp.a['coupon_id'] AS coupon_id, strftime(lines_l.create_time, '%Y-%m-%d') AS date_id, lines_l.create_time,
       lines_l.sku_num,
       CAST(lines_l.sku_num AS DECIMAL(16,2)) * TRY_CAST(lines_l.a['order_price'] AS DECIMAL(16,2)) AS split_original_amount,
       TRY_CAST(lines_l.a['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(lines_l.a['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
       TRY_CAST(lines_l.a['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
       lines_l.sts AS ts_ms
FROM lines_l
JOIN lines_latest o ON o.t = 'order_info' AND o.k = lines_l.a['order_id']
LEFT JOIN lines_latest act ON act.t = 'order_detail_activity' AND act.k = lines_l.id
LEFT JOIN lines_latest cp ON cp.t = 'order_detail_coupon' AND cp.k = lines_l.id
),
pays_rule_ev AS (
  SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM config_changes WHERE source['table'] = 'table_process_dim'
), pays_rule_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image['source_table'] ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM pays_rule_ev WHERE image['source_table'] IS NOT NULL
), pays_rules AS (
  SELECT image['source_table'] AS source_table, image['sink_table'] AS sink_table,
         string_split(image['sink_columns'], ',') AS cols, image['sink_row_key'] AS rk
  FROM pays_rule_ranked WHERE rn = 1 AND op <> 'd'
), pays_accepted AS (
  SELECT * FROM pays_rules WHERE coalesce(list_contains(cols, rk), false)
), pays_ev AS (
  SELECT e.seq, e.op, TRY_CAST(e.source['ts_ms'] AS BIGINT) AS sts,
         CASE WHEN e.op = 'd' THEN e."before" ELSE e."after" END AS image, a.sink_table, a.cols, a.rk
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes) e
  JOIN pays_accepted a ON e.source['table'] = a.source_table
  WHERE e.source['db'] = 'shop' AND e.op IN ('c', 'u', 'r', 'd')
), pays_keyed AS (
  SELECT *, image[rk] AS row_key FROM pays_ev WHERE image IS NOT NULL AND cardinality(image) > 0
), pays_good AS (
  SELECT * FROM pays_keyed WHERE row_key IS NOT NULL
), pays_last_delete AS (
  SELECT sink_table, row_key, sts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY sts DESC, seq DESC) AS rn
    FROM pays_good WHERE op = 'd') WHERE rn = 1
), pays_after_delete AS (
  SELECT g.* FROM pays_good g LEFT JOIN pays_last_delete d ON g.sink_table = d.sink_table AND g.row_key = d.row_key
  WHERE g.op <> 'd' AND (d.sts IS NULL OR g.sts > d.sts OR (g.sts = d.sts AND g.seq > d.seq))
), pays_entries AS (
  SELECT sink_table, row_key, sts, seq, cols, unnest(map_entries(image)) AS e FROM pays_after_delete
), pays_cells AS (
  SELECT sink_table, row_key, e.key AS k, e.value AS v,
         row_number() OVER (PARTITION BY sink_table, row_key, e.key ORDER BY sts DESC, seq DESC) AS rn
  FROM pays_entries WHERE list_contains(cols, e.key) AND e.value IS NOT NULL AND e.value <> ''
), pays_rows_present AS (
  SELECT DISTINCT sink_table, row_key FROM pays_after_delete
),
pays_dims AS (
SELECT r.sink_table, r.row_key,
       map_from_entries(coalesce(list(struct_pack(key := c.k, value := c.v)) FILTER (WHERE c.k IS NOT NULL), [])) AS pays_cells
FROM pays_rows_present r LEFT JOIN (SELECT * FROM pays_cells WHERE rn = 1) c
  ON r.sink_table = c.sink_table AND r.row_key = c.row_key
GROUP BY r.sink_table, r.row_key
), pays_dic AS (SELECT row_key AS dic_code, pays_cells['dic_name'] AS dic_name FROM pays_dims WHERE sink_table = 'dim_base_dic'), pays_line_ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts FROM trade_changes WHERE op = 'c'
), pays_line_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t,
           CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts,
           row_number() OVER (PARTITION BY source['table'],
             CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                  THEN "after"['order_detail_id'] ELSE "after"['id'] END ORDER BY sts DESC, seq DESC) AS rn
    FROM pays_line_ev WHERE source['table'] IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon'))
  WHERE rn = 1 AND k IS NOT NULL
), pays_l AS (
  SELECT k AS id, a, sts,
         CASE WHEN regexp_full_match(a['create_time'], '[0-9]+') THEN make_timestamp(CAST(a['create_time'] AS BIGINT) * 1000)
              ELSE try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num
  FROM pays_line_latest WHERE t = 'order_detail'
),
pays_lines AS (
SELECT pays_l.id, pays_l.a['order_id'] AS order_id, o.a['user_id'] AS user_id, pays_l.a['sku_id'] AS sku_id,
       pays_l.a['sku_name'] AS sku_name, o.a['province_id'] AS province_id,
       act.a['activity_id'] AS activity_id, act.a['activity_rule_id'] AS activity_rule_id,
       cp.a['coupon_id'] AS coupon_id, strftime(pays_l.create_time, '%Y-%m-%d') AS date_id, pays_l.create_time,
       pays_l.sku_num,
       CAST(pays_l.sku_num AS DECIMAL(16,2)) * TRY_CAST(pays_l.a['order_price'] AS DECIMAL(16,2)) AS split_original_amount,
       TRY_CAST(pays_l.a['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(pays_l.a['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
       TRY_CAST(pays_l.a['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
       pays_l.sts AS ts_ms
FROM pays_l
JOIN pays_line_latest o ON o.t = 'order_info' AND o.k = pays_l.a['order_id']
LEFT JOIN pays_line_latest act ON act.t = 'order_detail_activity' AND act.k = pays_l.id
LEFT JOIN pays_line_latest cp ON cp.t = 'order_detail_coupon' AND cp.k = pays_l.id
),
pays_pays AS (
  SELECT * FROM (
    SELECT "after"['order_id'] AS order_id, "after"['payment_type'] AS payment_type_code, d.dic_name AS payment_type_name,
           CASE WHEN regexp_full_match("after"['callback_time'], '[0-9]+') THEN make_timestamp(CAST("after"['callback_time'] AS BIGINT) * 1000) ELSE try_strptime("after"['callback_time'], '%Y-%m-%d %H:%M:%S') END AS callback_time, TRY_CAST(source['ts_ms'] AS BIGINT) AS pay_ms,
           row_number() OVER (PARTITION BY "after"['order_id'] ORDER BY TRY_CAST(source['ts_ms'] AS BIGINT) DESC, seq DESC) AS rn
    FROM trade_changes JOIN pays_dic d ON d.dic_code = "after"['payment_type']
    WHERE source['table'] = 'payment_info' AND op = 'u' AND "before"['payment_status'] IS NOT NULL
      AND "after"['payment_status'] = '1602' AND "after"['order_id'] IS NOT NULL) WHERE rn = 1
),
pays AS (
SELECT pays_l.id AS order_detail_id, pays_l.order_id, pays_l.user_id, pays_l.sku_id, pays_l.sku_name, pays_l.province_id, pays_l.activity_id,
       pays_l.activity_rule_id, pays_l.coupon_id, p.payment_type_code, p.payment_type_name, p.callback_time, pays_l.sku_num,
       pays_l.split_original_amount, pays_l.split_activity_amount, pays_l.split_coupon_amount,
       pays_l.split_total_amount AS split_payment_amount, p.pay_ms AS ts_ms
FROM pays_lines pays_l JOIN pays_pays p ON pays_l.order_id = p.order_id
),
cancels_line_ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts FROM trade_changes WHERE op = 'c'
), cancels_line_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t,
           CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                THEN "after"['order_detail_id'] ELSE "after"['id'] END AS k, "after" AS a, sts,
           row_number() OVER (PARTITION BY source['table'],
             CASE WHEN source['table'] IN ('order_detail_activity', 'order_detail_coupon')
                  THEN "after"['order_detail_id'] ELSE "after"['id'] END ORDER BY sts DESC, seq DESC) AS rn
    FROM cancels_line_ev WHERE source['table'] IN ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon'))
  WHERE rn = 1 AND k IS NOT NULL
), cancels_l AS (
  SELECT k AS id, a, sts,
         CASE WHEN regexp_full_match(a['create_time'], '[0-9]+') THEN make_timestamp(CAST(a['create_time'] AS BIGINT) * 1000)
              ELSE try_strptime(a['create_time'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS BIGINT) END AS sku_num
  FROM cancels_line_latest WHERE t = 'order_detail'
),
cancels_lines AS (
SELECT cancels_l.id, cancels_l.a['order_id'] AS order_id, o.a['user_id'] AS user_id, cancels_l.a['sku_id'] AS sku_id,
       cancels_l.a['sku_name'] AS sku_name, o.a['province_id'] AS province_id,
       act.a['activity_id'] AS activity_id, act.a['activity_rule_id'] AS activity_rule_id,
       cp.a['coupon_id'] AS coupon_id, strftime(cancels_l.create_time, '%Y-%m-%d') AS date_id, cancels_l.create_time,
       cancels_l.sku_num,
       CAST(cancels_l.sku_num AS DECIMAL(16,2)) * TRY_CAST(cancels_l.a['order_price'] AS DECIMAL(16,2)) AS split_original_amount,
       TRY_CAST(cancels_l.a['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
       TRY_CAST(cancels_l.a['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
       TRY_CAST(cancels_l.a['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
       cancels_l.sts AS ts_ms
FROM cancels_l
JOIN cancels_line_latest o ON o.t = 'order_info' AND o.k = cancels_l.a['order_id']
LEFT JOIN cancels_line_latest act ON act.t = 'order_detail_activity' AND act.k = cancels_l.id
LEFT JOIN cancels_line_latest cp ON cp.t = 'order_detail_coupon' AND cp.k = cancels_l.id
),
cancels_cancels AS (
  SELECT * FROM (
    SELECT "after"['id'] AS order_id, CASE WHEN regexp_full_match("after"['operate_time'], '[0-9]+') THEN make_timestamp(CAST("after"['operate_time'] AS BIGINT) * 1000) ELSE try_strptime("after"['operate_time'], '%Y-%m-%d %H:%M:%S') END AS cancel_time,
           TRY_CAST(source['ts_ms'] AS BIGINT) AS cancel_ms,
           row_number() OVER (PARTITION BY "after"['id'] ORDER BY TRY_CAST(source['ts_ms'] AS BIGINT) DESC, seq DESC) AS rn
    FROM trade_changes
    WHERE source['table'] = 'order_info' AND op = 'u' AND "before"['order_status'] = '1001'
      AND "after"['order_status'] = '1003' AND "after"['id'] IS NOT NULL) WHERE rn = 1
),
cancels AS (
SELECT cancels_l.id, cancels_l.order_id, cancels_l.user_id, cancels_l.sku_id, cancels_l.sku_name, cancels_l.province_id, cancels_l.activity_id, cancels_l.activity_rule_id,
       cancels_l.coupon_id, strftime(c.cancel_time, '%Y-%m-%d') AS date_id, c.cancel_time, cancels_l.sku_num,
       cancels_l.split_original_amount, cancels_l.split_activity_amount, cancels_l.split_coupon_amount, cancels_l.split_total_amount,
       c.cancel_ms AS ts_ms
FROM cancels_lines cancels_l JOIN cancels_cancels c ON cancels_l.order_id = c.order_id
),
paid_refunds_latest AS (
  SELECT * FROM (
    SELECT source['table'] AS t, "after"['id'] AS k, "after" AS a, ts_ms, seq,
           row_number() OVER (PARTITION BY source['table'], "after"['id'] ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM trade_changes
    WHERE op IN ('r', 'u') AND source['table'] IN ('refund_payment', 'order_refund_info', 'order_info')
      AND "after"['id'] IS NOT NULL) WHERE rn = 1
), paid_refunds_pays AS (SELECT * FROM paid_refunds_latest WHERE t = 'refund_payment' AND a['refund_status'] = '1602'),
paid_refunds_reqs AS (SELECT * FROM paid_refunds_latest WHERE t = 'order_refund_info' AND a['refund_status'] = '0705'),
paid_refunds_ords AS (SELECT * FROM paid_refunds_latest WHERE t = 'order_info' AND a['order_status'] = '1006'),
paid_refunds_matched AS (
  SELECT p.k AS id, p.a AS pa, p.ts_ms, r.a AS ra,
         row_number() OVER (PARTITION BY p.k ORDER BY r.ts_ms DESC, r.seq DESC) AS rn
  FROM paid_refunds_pays p JOIN paid_refunds_reqs r ON p.a['order_id'] = r.a['order_id'] AND p.a['sku_id'] = r.a['sku_id']
),
paid_refunds AS (
SELECT m.id, o.a['user_id'] AS user_id, m.pa['order_id'] AS order_id, m.pa['sku_id'] AS sku_id,
       o.a['province_id'] AS province_id, m.pa['payment_type'] AS payment_type_code,
       strftime(CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END, '%Y-%m-%d') AS date_id, CASE WHEN regexp_full_match(m.pa['callback_time'], '[0-9]+') THEN make_timestamp(CAST(m.pa['callback_time'] AS BIGINT) * 1000) ELSE try_strptime(m.pa['callback_time'], '%Y-%m-%d %H:%M:%S') END AS callback_time,
       CASE WHEN regexp_full_match(trim(m.ra['refund_num']), '[+-]?[0-9]+') THEN CAST(trim(m.ra['refund_num']) AS BIGINT) END AS refund_num, TRY_CAST(m.pa['total_amount'] AS DECIMAL(16,2)) AS refund_amount,
       m.ts_ms
FROM paid_refunds_matched m JOIN paid_refunds_ords o ON o.k = m.pa['order_id']
WHERE m.rn = 1
)
, o AS (SELECT date_id AS d, count(DISTINCT order_id) AS n, sum(coalesce(split_total_amount, 0)) AS a FROM lines GROUP BY 1),
p AS (SELECT strftime(callback_time, '%Y-%m-%d') AS d, sum(coalesce(split_payment_amount, 0)) AS a FROM pays GROUP BY 1),
c AS (SELECT date_id AS d, sum(coalesce(split_total_amount, 0)) AS a FROM cancels GROUP BY 1),
r AS (SELECT date_id AS d, sum(coalesce(refund_amount, 0)) AS a FROM paid_refunds GROUP BY 1),
days AS (SELECT d FROM o UNION SELECT d FROM p UNION SELECT d FROM c UNION SELECT d FROM r)
SELECT days.d AS cur_date, coalesce(o.n, 0) AS order_count,
       CAST(coalesce(o.a, 0) AS DECIMAL(26,2)) AS order_amount, CAST(coalesce(p.a, 0) AS DECIMAL(26,2)) AS paid_amount,
       CAST(coalesce(c.a, 0) AS DECIMAL(26,2)) AS cancel_amount, CAST(coalesce(r.a, 0) AS DECIMAL(26,2)) AS refund_amount
FROM days LEFT JOIN o ON o.d = days.d LEFT JOIN p ON p.d = days.d LEFT JOIN c ON c.d = days.d LEFT JOIN r ON r.d = days.d
WHERE days.d IS NOT NULL
