SELECT regexp_extract(path, '^(.*)/', 1) AS folder, count(DISTINCT path) AS n_files, count(*) AS n_rows,
       count(DISTINCT (path, replace(replace(replace(line, chr(13), ''), ',', '，'), '"', '＂'))) AS n_sentences,
       max(modified_at) AS latest_modified_at
FROM corpus_lines
GROUP BY 1
