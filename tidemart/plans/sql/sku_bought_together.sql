-- Pairs of SKUs in one order, with their lift.
WITH orders AS (
  SELECT DISTINCT "after"['id'] AS order_id FROM trade_changes WHERE source['table'] = 'order_info' AND op = 'c'
), versions AS (
  SELECT "after"['id'] AS id, "after"['order_id'] AS order_id, "after"['sku_id'] AS sku_id,
         row_number() OVER (PARTITION BY "after"['id'] ORDER BY TRY_CAST(source['ts_ms'] AS BIGINT) DESC, seq DESC) AS rn
  FROM trade_changes WHERE source['table'] = 'order_detail' AND op = 'c' AND "after"['order_id'] IN (SELECT order_id FROM orders)
), held AS (
  SELECT DISTINCT order_id, sku_id FROM versions WHERE rn = 1 AND id IS NOT NULL AND sku_id IS NOT NULL
), totals AS (
  SELECT sku_id, count(*) AS orders FROM held GROUP BY sku_id
), pairs AS (
  SELECT a.sku_id AS sku_id_1, b.sku_id AS sku_id_2, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_id_1, sku_id_2, orders_together, t1.orders AS orders_1, t2.orders AS orders_2,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (t1.orders::DOUBLE * t2.orders) AS lift
FROM pairs JOIN totals t1 ON t1.sku_id = sku_id_1 JOIN totals t2 ON t2.sku_id = sku_id_2
