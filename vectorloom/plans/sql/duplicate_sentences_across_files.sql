WITH c AS (
  SELECT path, replace(regexp_extract(path, '([^/]*)$', 1), '.txt', '') AS id,
         replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence
  FROM corpus_lines
)
SELECT sentence, count(DISTINCT path) AS n_paths, count(DISTINCT id) AS n_ids, count(*) AS n_rows
FROM c GROUP BY sentence HAVING count(DISTINCT path) >= 2
