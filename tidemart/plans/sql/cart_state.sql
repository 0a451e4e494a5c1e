-- Daily cart-line state: per (id, day) and column, the latest non-null value.
WITH ev AS (
  SELECT "after"['id'] AS id, strftime(make_timestamp(ts_ms * 1000), '%Y%m%d') AS ds, ts_ms, seq, "after" AS a
  FROM trade_changes
  WHERE source['table'] = 'cart_info' AND op IN ('c', 'u', 'r') AND "after"['id'] IS NOT NULL
), typed AS (
  SELECT id, ds, ts_ms, seq,
         coalesce(CASE WHEN regexp_full_match(trim(a['is_ordered']), '[+-]?[0-9]+') THEN CAST(trim(a['is_ordered']) AS INTEGER) END, 0) AS is_ordered,
         coalesce(CASE WHEN regexp_full_match(trim(a['sku_num']), '[+-]?[0-9]+') THEN CAST(trim(a['sku_num']) AS INTEGER) END, 0) AS sku_num,
         a['create_time'] AS create_time, a['user_id'] AS user_id, a['sku_id'] AS sku_id,
         a['sku_name'] AS sku_name, a['operate_time'] AS operate_time
  FROM ev
), pick AS (
  SELECT id, ds,
    first(is_ordered ORDER BY ts_ms DESC, seq DESC) AS is_ordered,
    first(sku_num ORDER BY ts_ms DESC, seq DESC) AS sku_num,
    first(create_time ORDER BY ts_ms DESC, seq DESC) FILTER (WHERE create_time IS NOT NULL) AS create_time,
    first(user_id ORDER BY ts_ms DESC, seq DESC) FILTER (WHERE user_id IS NOT NULL) AS user_id,
    first(sku_id ORDER BY ts_ms DESC, seq DESC) FILTER (WHERE sku_id IS NOT NULL) AS sku_id,
    first(sku_name ORDER BY ts_ms DESC, seq DESC) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
    first(operate_time ORDER BY ts_ms DESC, seq DESC) FILTER (WHERE operate_time IS NOT NULL) AS operate_time,
    max(ts_ms) AS ts_ms
  FROM typed GROUP BY id, ds
)
SELECT id, ds, ts_ms, is_ordered, sku_num,
       CASE WHEN regexp_full_match(create_time, '[0-9]+') THEN make_timestamp(CAST(create_time AS BIGINT) * 1000)
            ELSE try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS create_time,
       user_id, sku_id, sku_name,
       CASE WHEN regexp_full_match(operate_time, '[0-9]+') THEN make_timestamp(CAST(operate_time AS BIGINT) * 1000)
            ELSE try_strptime(operate_time, '%Y-%m-%d %H:%M:%S') END AS operate_time
FROM pick
