-- Per SKU: good, medium, bad and automatic ratings and the good share.
WITH comm_rule_ev AS (
  SELECT seq, ts_ms, op, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM config_changes WHERE source['table'] = 'table_process_dim'
), comm_rule_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image['source_table'] ORDER BY ts_ms DESC, seq DESC) AS rn
  FROM comm_rule_ev WHERE image['source_table'] IS NOT NULL
), comm_rules AS (
  SELECT image['source_table'] AS source_table, image['sink_table'] AS sink_table,
         string_split(image['sink_columns'], ',') AS cols, image['sink_row_key'] AS rk
  FROM comm_rule_ranked WHERE rn = 1 AND op <> 'd'
), comm_accepted AS (
  SELECT * FROM comm_rules WHERE coalesce(list_contains(cols, rk), false)
), comm_ev AS (
  SELECT e.seq, e.op, TRY_CAST(e.source['ts_ms'] AS BIGINT) AS sts,
         CASE WHEN e.op = 'd' THEN e."before" ELSE e."after" END AS image, a.sink_table, a.cols, a.rk
  FROM (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes) e
  JOIN comm_accepted a ON e.source['table'] = a.source_table
  WHERE e.source['db'] = 'shop' AND e.op IN ('comm_c', 'u', 'r', 'd')
), comm_keyed AS (
  SELECT *, image[rk] AS row_key FROM comm_ev WHERE image IS NOT NULL AND cardinality(image) > 0
), comm_good AS (
  SELECT * FROM comm_keyed WHERE row_key IS NOT NULL
), comm_last_delete AS (
  SELECT sink_table, row_key, sts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY sts DESC, seq DESC) AS rn
    FROM comm_good WHERE op = 'd') WHERE rn = 1
), comm_after_delete AS (
  SELECT g.* FROM comm_good g LEFT JOIN comm_last_delete d ON g.sink_table = d.sink_table AND g.row_key = d.row_key
  WHERE g.op <> 'd' AND (d.sts IS NULL OR g.sts > d.sts OR (g.sts = d.sts AND g.seq > d.seq))
), comm_entries AS (
  SELECT sink_table, row_key, sts, seq, cols, unnest(map_entries(image)) AS e FROM comm_after_delete
), comm_cells AS (
  SELECT sink_table, row_key, e.key AS k, e.value AS v,
         row_number() OVER (PARTITION BY sink_table, row_key, e.key ORDER BY sts DESC, seq DESC) AS rn
  FROM comm_entries WHERE list_contains(cols, e.key) AND e.value IS NOT NULL AND e.value <> ''
), comm_rows_present AS (
  SELECT DISTINCT sink_table, row_key FROM comm_after_delete
),
comm_dims AS (
SELECT r.sink_table, r.row_key,
       map_from_entries(coalesce(list(struct_pack(key := comm_c.k, value := comm_c.v)) FILTER (WHERE comm_c.k IS NOT NULL), [])) AS comm_cells
FROM comm_rows_present r LEFT JOIN (SELECT * FROM comm_cells WHERE rn = 1) comm_c
  ON r.sink_table = comm_c.sink_table AND r.row_key = comm_c.row_key
GROUP BY r.sink_table, r.row_key
), comm_dic AS (SELECT row_key AS dic_code, comm_cells['dic_name'] AS dic_name FROM comm_dims WHERE sink_table = 'dim_base_dic'),
comm_c AS (
  SELECT "after"['id'] AS id, "after"['user_id'] AS user_id, "after"['sku_id'] AS sku_id,
         "after"['appraise'] AS appraise, d.dic_name AS appraise_name, "after"['comment_txt'] AS comment_txt,
         TRY_CAST(source['ts_ms'] AS BIGINT) AS ts, seq
  FROM trade_changes JOIN comm_dic d ON d.dic_code = "after"['appraise']
  WHERE source['table'] = 'comment_info' AND "after" IS NOT NULL AND "after"['id'] IS NOT NULL
),
comm AS (
SELECT id, user_id, sku_id, appraise, appraise_name, comment_txt, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM comm_c) WHERE rn = 1
)
SELECT sku_id, count(*) FILTER (WHERE appraise = '1201') AS good, count(*) FILTER (WHERE appraise = '1202') AS medium,
       count(*) FILTER (WHERE appraise = '1203') AS bad, count(*) FILTER (WHERE appraise = '1204') AS auto,
       count(*) AS total, (count(*) FILTER (WHERE appraise = '1201'))::DOUBLE / count(*)::DOUBLE AS good_rate
FROM comm WHERE sku_id IS NOT NULL GROUP BY 1
