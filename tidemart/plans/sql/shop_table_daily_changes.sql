-- Net change of each row and day: the state after the day's last event against the state after the last earlier day's.
WITH ev AS (
  SELECT seq, op, source['table'] AS table_name, CAST(source['ts_ms'] AS BIGINT) AS sts, CASE WHEN op <> 'd' THEN "after" END AS cells,
         CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes)
  WHERE source['db'] = 'shop' AND op IN ('c', 'u', 'd', 'r') AND regexp_full_match(source['ts_ms'], '-?[0-9]+')
), keyed AS (
  SELECT *, CASE WHEN table_name = 'base_dic' THEN image['dic_code'] ELSE image['id'] END AS row_key,
         CAST(floor(sts / 86400000) AS BIGINT) AS day, list_sort(map_entries(cells)) AS content
  FROM ev WHERE cardinality(image) > 0
), ends AS (
  SELECT *, lag(content) OVER (PARTITION BY table_name, row_key ORDER BY day) AS old
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, day ORDER BY sts DESC, seq DESC) AS rn FROM keyed WHERE row_key <> '')
  WHERE rn = 1
)
SELECT strftime(make_timestamp(day * 86400000000), '%Y-%m-%d') AS change_date, table_name, row_key,
       CASE WHEN old IS NULL THEN 'insert' WHEN content IS NULL THEN 'delete' ELSE 'update' END AS change, cells
FROM ends WHERE content IS DISTINCT FROM old
