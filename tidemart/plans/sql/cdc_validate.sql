-- Validation verdict and first failed check for every change event.
WITH ev AS (
  SELECT seq, source, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes)
), r AS (
  SELECT seq, source['table'] AS table_name, op,
         CASE WHEN source['db'] IS DISTINCT FROM 'shop' THEN 'other_db'
              WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
              WHEN image IS NULL OR cardinality(image) = 0 THEN 'empty_image' END AS reason
  FROM ev
)
SELECT seq, table_name, op, reason IS NULL AS valid, reason FROM r
