SELECT path, line_no, replace(regexp_extract(path, '([^/]*)$', 1), '.txt', '') AS id, line
FROM corpus_lines
