SELECT DISTINCT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
FROM stopword_lines
