-- Paid order lines: latest successful payment of a known type per order, joined to its lines.
WITH rule_ev AS (
  SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM config_changes WHERE source['table'] = 'table_process_dim'
), rule_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image['source_table'] ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM rule_ev WHERE image['source_table'] IS NOT NULL
), rules AS (
  SELECT image['source_table'] AS source_table, image['sink_table'] AS sink_table,
         string_split(image['sink_columns'], ',') AS cols, image['sink_row_key'] AS rk
  FROM rule_ranked WHERE rn = 1 AND op <> 'd'
), accepted AS (
  SELECT * FROM rules WHERE coalesce(list_contains(cols, rk), false)
), ev AS (
  SELECT e.seq, e.op, TRY_CAST(e.source['ts_ms'] AS BIGINT) AS sts,
         CASE WHEN e.op = 'd' THEN e."before" ELSE e."after" END AS image, a.sink_table, a.cols, a.rk
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes) e
  JOIN accepted a ON e.source['table'] = a.source_table
  WHERE e.source['db'] = 'shop' AND e.op IN ('c', 'u', 'r', 'd')
), keyed AS (
  SELECT *, image[rk] AS row_key FROM ev WHERE image IS NOT NULL AND cardinality(image) > 0
), good AS (
  SELECT * FROM keyed WHERE row_key IS NOT NULL
), last_delete AS (
  SELECT sink_table, row_key, sts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY sts DESC, seq DESC) AS rn
    FROM good WHERE op = 'd') WHERE rn = 1
), after_delete AS (
  SELECT g.* FROM good g LEFT JOIN last_delete d ON g.sink_table = d.sink_table AND g.row_key = d.row_key
  WHERE g.op <> 'd' AND (d.sts IS NULL OR g.sts > d.sts OR (g.sts = d.sts AND g.seq > d.seq))
), entries AS (
  SELECT sink_table, row_key, sts, seq, cols, unnest(map_entries(image)) AS e FROM after_delete
), cells AS (
  SELECT sink_table, row_key, e.key AS k, e.value AS v,
         row_number() OVER (PARTITION BY sink_table, row_key, e.key ORDER BY sts DESC, seq DESC) AS rn
  FROM entries WHERE list_contains(cols, e.key) AND e.value IS NOT NULL AND e.value <> ''
), rows_present AS (
  SELECT DISTINCT sink_table, row_key FROM after_delete
),
dims AS (
SELECT r.sink_table, r.row_key,
       map_from_entries(coalesce(list(struct_pack(key := c.k, value := c.v)) FILTER (WHERE c.k IS NOT NULL), [])) AS cells
FROM rows_present r LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c
  ON r.sink_table = c.sink_table AND r.row_key = c.row_key
GROUP BY r.sink_table, r.row_key
), dic AS (SELECT row_key AS dic_code, cells['dic_name'] AS dic_name FROM dims WHERE sink_table = 'dim_base_dic'), line_ev AS (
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
pays AS (
  SELECT * FROM (
    SELECT "after"['order_id'] AS order_id, "after"['payment_type'] AS payment_type_code, d.dic_name AS payment_type_name,
           CASE WHEN regexp_full_match("after"['callback_time'], '[0-9]+') THEN make_timestamp(CAST("after"['callback_time'] AS BIGINT) * 1000) ELSE try_strptime("after"['callback_time'], '%Y-%m-%d %H:%M:%S') END AS callback_time, TRY_CAST(source['ts_ms'] AS BIGINT) AS pay_ms,
           row_number() OVER (PARTITION BY "after"['order_id'] ORDER BY TRY_CAST(source['ts_ms'] AS BIGINT) DESC, seq DESC) AS rn
    FROM trade_changes JOIN dic d ON d.dic_code = "after"['payment_type']
    WHERE source['table'] = 'payment_info' AND op = 'u' AND "before"['payment_status'] IS NOT NULL
      AND "after"['payment_status'] = '1602' AND "after"['order_id'] IS NOT NULL) WHERE rn = 1
)
SELECT l.id AS order_detail_id, l.order_id, l.user_id, l.sku_id, l.sku_name, l.province_id, l.activity_id,
       l.activity_rule_id, l.coupon_id, p.payment_type_code, p.payment_type_name, p.callback_time, l.sku_num,
       l.split_original_amount, l.split_activity_amount, l.split_coupon_amount,
       l.split_total_amount AS split_payment_amount, p.pay_ms AS ts_ms
FROM lines l JOIN pays p ON l.order_id = p.order_id
