-- Current comments with the lexicon words that occur in their text.
WITH ev AS (
  SELECT seq, op, TRY_CAST(source['ts_ms'] AS BIGINT) AS sts, "after" AS a, CASE WHEN op = 'd' THEN "before" ELSE "after" END AS image
  FROM trade_changes WHERE source['db'] = 'shop' AND source['table'] = 'comment_info' AND op IN ('c', 'u', 'd', 'r')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image['id'] ORDER BY sts DESC, seq DESC) AS rn FROM ev WHERE image['id'] <> ''
), words AS (
  SELECT DISTINCT regexp_replace(piece, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS word FROM (
    SELECT unnest(regexp_split_to_array(content, '\r\n|\n|\r|,')) AS piece
    FROM word_files WHERE starts_with(path, 'lexicon/') AND ends_with(path, '.txt'))
)
SELECT image['id'] AS id, a['user_id'] AS user_id, a['sku_id'] AS sku_id,
       coalesce((SELECT list(word ORDER BY word) FROM words WHERE word <> '' AND contains(a['comment_txt'], word)), []) AS words
FROM ranked WHERE rn = 1 AND op <> 'd'
