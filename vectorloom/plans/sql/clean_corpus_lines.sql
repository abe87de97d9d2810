SELECT path, line_no, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂') AS sentence
FROM corpus_lines
