-- The log split: dirty records, then err, start, page, display and action rows with the repaired new-visitor flag.
WITH recs AS (
  SELECT seq, any_value(value) AS value FROM app_log WHERE value IS NOT NULL GROUP BY seq
), parsed AS (
  SELECT seq, value, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj FROM recs
), objs AS (
  SELECT seq, TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts,
    CASE WHEN json_type(value, '$.common') = 'OBJECT'
         THEN json_transform(json_extract(value, '$.common'), '"MAP(VARCHAR, VARCHAR)"') END AS common,
    CASE WHEN json_type(value, '$.page') = 'OBJECT'
         THEN json_transform(json_extract(value, '$.page'), '"MAP(VARCHAR, VARCHAR)"') END AS page,
    CASE WHEN json_type(value, '$.start') = 'OBJECT'
         THEN json_transform(json_extract(value, '$.start'), '"MAP(VARCHAR, VARCHAR)"') END AS start,
    CASE WHEN json_type(value, '$.err') = 'OBJECT'
         THEN json_transform(json_extract(value, '$.err'), '"MAP(VARCHAR, VARCHAR)"') END AS err,
    CASE WHEN json_type(value, '$.displays') = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(value, '$.displays[*]'),
                                               lambda x: json_type(x) IN ('OBJECT', 'NULL')))
         THEN json_transform(json_extract(value, '$.displays'), '["MAP(VARCHAR, VARCHAR)"]') END AS displays,
    CASE WHEN json_type(value, '$.actions') = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(value, '$.actions[*]'),
                                               lambda x: json_type(x) IN ('OBJECT', 'NULL')))
         THEN json_transform(json_extract(value, '$.actions'), '["MAP(VARCHAR, VARCHAR)"]') END AS actions
  FROM parsed WHERE is_obj
), first_rec AS (
  SELECT common['mid'] AS mid, ts, common['is_new'] AS is_new FROM (
    SELECT *, row_number() OVER (PARTITION BY common['mid'] ORDER BY ts, seq) AS rn
    FROM objs WHERE common['mid'] IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1
), anchors AS (
  SELECT mid, CASE WHEN is_new = '1' THEN floor(ts / 86400000) ELSE floor(ts / 86400000) - 1 END AS anchor_day
  FROM first_rec
), fixed AS (
  SELECT o.seq, o.ts, o.page, o.start, o.err, o.displays, o.actions,
         CASE WHEN o.common['is_new'] = '1' AND o.ts IS NOT NULL AND a.anchor_day IS NOT NULL
                   AND floor(o.ts / 86400000) <> a.anchor_day
              THEN map_concat(o.common, MAP {'is_new': '0'}) ELSE o.common END AS common
  FROM objs o LEFT JOIN anchors a ON a.mid = o.common['mid']
), displayed AS (
  SELECT seq, ts, common, page, generate_subscripts(displays, 1) - 1 AS idx, unnest(displays) AS d
  FROM fixed WHERE start IS NULL AND displays IS NOT NULL
), acted AS (
  SELECT seq, common, page, generate_subscripts(actions, 1) - 1 AS idx, unnest(actions) AS a
  FROM fixed WHERE start IS NULL AND actions IS NOT NULL
)
SELECT 'dirty' AS stream, seq, 0 AS idx, NULL::BIGINT AS ts, NULL::MAP(VARCHAR, VARCHAR) AS common,
       NULL::MAP(VARCHAR, VARCHAR) AS page, NULL::MAP(VARCHAR, VARCHAR) AS start, NULL::MAP(VARCHAR, VARCHAR) AS detail,
       value AS raw
FROM parsed WHERE NOT is_obj
UNION ALL SELECT 'err', seq, 0, ts, common, page, start, err, NULL FROM fixed WHERE err IS NOT NULL
UNION ALL SELECT 'start', seq, 0, ts, common, page, start, NULL, NULL FROM fixed WHERE start IS NOT NULL
UNION ALL SELECT 'page', seq, 0, ts, common, page, NULL, NULL, NULL FROM fixed WHERE start IS NULL
UNION ALL SELECT 'display', seq, idx, ts, common, page, NULL, d, NULL FROM displayed
UNION ALL SELECT 'action', seq, idx, NULL, common, page, NULL, a, NULL FROM acted
