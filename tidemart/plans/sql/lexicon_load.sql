-- Distinct words of the lexicon word lists.
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(content, '\r\n|\n|\r|,')) AS piece
  FROM word_files WHERE starts_with(path, 'lexicon/') AND ends_with(path, '.txt')
), trimmed AS (
  SELECT regexp_replace(piece, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS word FROM pieces
)
SELECT DISTINCT word FROM trimmed WHERE word <> ''
