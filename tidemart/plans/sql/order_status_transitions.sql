-- Every change of an order's status; inserts come from null; re-deliveries collapse.
SELECT DISTINCT "after"['id'] AS order_id, TRY_CAST(source['ts_ms'] AS BIGINT) AS ts_ms,
       CASE WHEN op = 'u' THEN "before"['order_status'] END AS from_status, "after"['order_status'] AS to_status,
       make_timestamp(TRY_CAST(source['ts_ms'] AS BIGINT) * 1000) AS change_time
FROM trade_changes
WHERE source['table'] = 'order_info'
  AND (op IN ('c', 'r') OR (op = 'u' AND "before"['order_status'] IS DISTINCT FROM "after"['order_status']))
