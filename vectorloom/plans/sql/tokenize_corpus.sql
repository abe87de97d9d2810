WITH sent AS (
  SELECT DISTINCT path, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence
  FROM corpus_lines
), tok AS (
  SELECT path, sentence, regexp_extract_all(sentence, '[\p{L}\p{N}]+') AS toks FROM sent
)
SELECT path, sentence, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
FROM tok
