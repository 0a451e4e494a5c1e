-- Fact changes routed by the fact rule in force at each event's capture time.
WITH rule_ev AS (
  SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM config_changes WHERE source['table'] = 'table_process_dwd'
), rules AS (
  SELECT seq, ts_ms, op = 'd' AS removed, image['source_table'] AS source_table,
         CASE image['source_type'] WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd'
              ELSE image['source_type'] END AS rule_op,
         image['sink_table'] AS sink_table, string_split(image['sink_columns'], ',') AS cols
  FROM rule_ev
), ev AS (
  SELECT seq, source['table'] AS source_table, op, ts_ms, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image,
         CASE WHEN op = 'r' THEN 'c' ELSE op END AS match_op
  FROM trade_changes WHERE source['db'] = 'shop'
), in_force AS (
  SELECT e.*, r.removed, r.sink_table, r.cols,
         row_number() OVER (PARTITION BY e.seq ORDER BY r.ts_ms DESC, r.seq DESC) AS rn
  FROM ev e JOIN rules r ON r.source_table = e.source_table AND r.rule_op = e.match_op AND r.ts_ms <= e.ts_ms
)
SELECT sink_table, seq, source_table, op, ts_ms,
       CASE WHEN image IS NULL THEN NULL ELSE map_from_entries(
         coalesce(list_filter(map_entries(image), lambda x: list_contains(cols, x.key)), [])) END AS data
FROM in_force WHERE rn = 1 AND NOT removed
