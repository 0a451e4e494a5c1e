-- Current rows of every shop table: the latest valid event of each key, unless it deletes the row.
WITH ev AS (
  SELECT seq, op, source['table'] AS table_name, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts, "after" AS cells,
         CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes)
  WHERE source['db'] = 'shop' AND op IN ('c', 'u', 'd', 'r')
), keyed AS (
  SELECT *, CASE WHEN table_name = 'base_dic' THEN image['dic_code'] ELSE image['id'] END AS row_key
  FROM ev WHERE cardinality(image) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key ORDER BY sts DESC, seq DESC) AS rn FROM keyed WHERE row_key <> ''
)
SELECT table_name, row_key, cells FROM ranked WHERE rn = 1 AND op <> 'd'
