-- Orders against payments and refunds, from the latest row of each shop table key.
WITH ev AS (
  SELECT seq, op, source['table'] AS t, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts, "after" AS cells,
         CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM trade_changes
  WHERE source['db'] = 'shop' AND op IN ('c', 'u', 'd', 'r') AND source['table'] IN ('order_info', 'payment_info', 'refund_payment')
), ranked AS (
  SELECT *, image['id'] AS row_key, row_number() OVER (PARTITION BY t, image['id'] ORDER BY sts DESC, seq DESC) AS rn
  FROM ev WHERE image['id'] <> ''
), cur AS (
  SELECT t, row_key, cells, TRY_CAST(cells['total_amount'] AS DECIMAL(16, 2)) AS amount FROM ranked WHERE rn = 1 AND op <> 'd'
), money AS (
  SELECT cells['order_id'] AS order_id,
         COALESCE(SUM(amount) FILTER (t = 'payment_info' AND cells['payment_status'] = '1602'), 0) AS paid,
         COALESCE(SUM(amount) FILTER (t = 'refund_payment' AND cells['refund_status'] = '1602'), 0) AS refunded
  FROM cur WHERE t <> 'order_info' GROUP BY 1
), j AS (
  SELECT COALESCE(o.row_key, m.order_id) AS order_id, o.row_key IS NOT NULL AS known, o.cells['order_status'] AS order_status,
         o.amount AS order_amount, COALESCE(m.paid, 0) AS paid, COALESCE(m.refunded, 0) AS refunded
  FROM (SELECT * FROM cur WHERE t = 'order_info') o FULL JOIN money m ON o.row_key = m.order_id
)
SELECT order_id, order_status, order_amount, paid::DECIMAL(26, 2) AS paid_amount, refunded::DECIMAL(26, 2) AS refunded_amount,
       list_filter([CASE WHEN NOT known THEN 'no_order' END, CASE WHEN paid <> 0 AND paid <> order_amount THEN 'amount_differs' END,
                    CASE WHEN order_status = '1001' AND paid > 0 THEN 'paid_but_open' END,
                    CASE WHEN order_status IN ('1002', '1004', '1005', '1006') AND paid = 0 THEN 'not_paid' END,
                    CASE WHEN order_status = '1003' AND paid > refunded THEN 'cancelled_not_refunded' END,
                    CASE WHEN refunded > paid THEN 'refund_too_high' END], lambda x: x IS NOT NULL) AS issues
FROM j
