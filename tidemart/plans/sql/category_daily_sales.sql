-- Daily order amount and quantity by top-level category.
WITH dims_rule_ev AS (
  SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM config_changes WHERE source['table'] = 'table_process_dim'
), dims_rule_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image['source_table'] ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM dims_rule_ev WHERE image['source_table'] IS NOT NULL
), dims_rules AS (
  SELECT image['source_table'] AS source_table, image['sink_table'] AS sink_table,
         string_split(image['sink_columns'], ',') AS cols, image['sink_row_key'] AS rk
  FROM dims_rule_ranked WHERE rn = 1 AND op <> 'd'
), dims_accepted AS (
  SELECT * FROM dims_rules WHERE coalesce(list_contains(cols, rk), false)
), dims_ev AS (
  SELECT e.seq, e.op, TRY_CAST(e.source['ts_ms'] AS BIGINT) AS sts,
         CASE WHEN e.op = 'd' THEN e."before" ELSE e."after" END AS image, a.sink_table, a.cols, a.rk
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes) e
  JOIN dims_accepted a ON e.source['table'] = a.source_table
  WHERE e.source['db'] = 'shop' AND e.op IN ('c', 'u', 'r', 'd')
), dims_keyed AS (
  SELECT *, image[rk] AS row_key FROM dims_ev WHERE image IS NOT NULL AND cardinality(image) > 0
), dims_good AS (
  SELECT * FROM dims_keyed WHERE row_key IS NOT NULL
), dims_last_delete AS (
  SELECT sink_table, row_key, sts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY sts DESC, seq DESC) AS rn
    FROM dims_good WHERE op = 'd') WHERE rn = 1
), dims_after_delete AS (
  SELECT g.* FROM dims_good g LEFT JOIN dims_last_delete d ON g.sink_table = d.sink_table AND g.row_key = d.row_key
  WHERE g.op <> 'd' AND (d.sts IS NULL OR g.sts > d.sts OR (g.sts = d.sts AND g.seq > d.seq))
), dims_entries AS (
  SELECT sink_table, row_key, sts, seq, cols, unnest(map_entries(image)) AS e FROM dims_after_delete
), cells AS (
  SELECT sink_table, row_key, e.key AS k, e.value AS v,
         row_number() OVER (PARTITION BY sink_table, row_key, e.key ORDER BY sts DESC, seq DESC) AS rn
  FROM dims_entries WHERE list_contains(cols, e.key) AND e.value IS NOT NULL AND e.value <> ''
), dims_rows_present AS (
  SELECT DISTINCT sink_table, row_key FROM dims_after_delete
),
dims AS (
SELECT r.sink_table, r.row_key,
       map_from_entries(coalesce(list(struct_pack(key := c.k, value := c.v)) FILTER (WHERE c.k IS NOT NULL), [])) AS cells
FROM dims_rows_present r LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c
  ON r.sink_table = c.sink_table AND r.row_key = c.row_key
GROUP BY r.sink_table, r.row_key
),
lines_ev AS (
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
)
, d AS (SELECT sink_table, row_key, cells FROM dims),
cat AS (
  SELECT sku.row_key AS sku_id, c2.cells['category1_id'] AS category1_id, c1.cells['name'] AS category1_name
  FROM d sku
  LEFT JOIN d c3 ON c3.sink_table = 'dim_base_category3' AND c3.row_key = sku.cells['category3_id']
  LEFT JOIN d c2 ON c2.sink_table = 'dim_base_category2' AND c2.row_key = c3.cells['category2_id']
  LEFT JOIN d c1 ON c1.sink_table = 'dim_base_category1' AND c1.row_key = c2.cells['category1_id']
  WHERE sku.sink_table = 'dim_sku_info'
)
SELECT l.date_id AS cur_date, c.category1_id, c.category1_name, count(DISTINCT l.order_id) AS order_count,
       sum(coalesce(l.sku_num, 0))::BIGINT AS sku_num, CAST(sum(coalesce(l.split_total_amount, 0)) AS DECIMAL(26,2)) AS order_amount
FROM lines l LEFT JOIN cat c ON c.sku_id = l.sku_id GROUP BY 1, 2, 3
