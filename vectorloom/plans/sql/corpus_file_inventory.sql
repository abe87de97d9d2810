WITH lines AS (SELECT DISTINCT path, line_no, line FROM corpus_lines)
SELECT c.path, regexp_extract(c.path, '^(.*)/', 1) AS folder,
       replace(regexp_extract(c.path, '([^/]*)$', 1), '.txt', '') AS id,
       c.n_rows, c.n_lines, l.n_chars, c.modified_at
FROM (SELECT path, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, max(modified_at) AS modified_at
      FROM corpus_lines GROUP BY path) c
JOIN (SELECT path, sum(length(line)) AS n_chars FROM lines GROUP BY path) l USING (path)
