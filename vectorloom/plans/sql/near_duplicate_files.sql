WITH every AS (
  SELECT path, line, modified_at FROM corpus_lines UNION ALL SELECT path, line, modified_at FROM delivered_lines
), latest AS (
  SELECT path, max(modified_at) AS modified_at FROM every GROUP BY path
), sets AS (
  SELECT DISTINCT path, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence
  FROM every JOIN latest USING (path, modified_at)
), sizes AS (
  SELECT path, count(*) AS n FROM sets GROUP BY path
), common AS (
  SELECT a.path AS path_a, b.path AS path_b, count(*) AS n_common
  FROM sets a JOIN sets b ON a.sentence = b.sentence AND a.path < b.path GROUP BY ALL
)
SELECT path_a, path_b, a.n AS n_a, b.n AS n_b, n_common, n_common / (a.n + b.n - n_common) AS jaccard
FROM common JOIN sizes a ON a.path = path_a JOIN sizes b ON b.path = path_b
WHERE n_common / (a.n + b.n - n_common) > 0.8
