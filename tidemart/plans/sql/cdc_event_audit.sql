-- Per database, table and operation: volumes, re-deliveries, time range and capture lag.
WITH ev AS (
  SELECT *, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts,
         row_number() OVER (PARTITION BY list_sort(map_entries(source)), op, list_sort(map_entries("before")),
                            list_sort(map_entries("after")) ORDER BY seq) AS copy_no
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes)
)
SELECT source['db'] AS db, source['table'] AS table_name, op, count(*) AS events,
       count(*) FILTER (WHERE copy_no > 1) AS redelivered, min(sts) AS first_ms, max(sts) AS last_ms,
       max(ts_ms - sts) AS max_lag_ms
FROM ev GROUP BY 1, 2, 3
