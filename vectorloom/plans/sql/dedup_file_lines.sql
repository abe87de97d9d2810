SELECT path, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence,
       count(*) AS n_rows, min(line_no) AS first_line_no
FROM corpus_lines
GROUP BY 1, 2
