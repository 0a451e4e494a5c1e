-- Final dimension tables: fold every shop change of each rule's source table.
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
)
SELECT r.sink_table, r.row_key,
       map_from_entries(coalesce(list(struct_pack(key := c.k, value := c.v)) FILTER (WHERE c.k IS NOT NULL), [])) AS cells
FROM rows_present r LEFT JOIN (SELECT * FROM cells WHERE rn = 1) c
  ON r.sink_table = c.sink_table AND r.row_key = c.row_key
GROUP BY r.sink_table, r.row_key
