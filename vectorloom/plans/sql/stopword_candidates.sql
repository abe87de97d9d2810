WITH sent AS (
  SELECT DISTINCT path, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence
  FROM corpus_lines
), tok AS (
  SELECT unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS word FROM sent
), c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 20
