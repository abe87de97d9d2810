WITH wt AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS tok FROM word_vector_lines WHERE line_no > 1
), wp AS (
  SELECT line_no, tok[1] AS word, list_transform(tok[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(x) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN TRY_CAST(x AS DOUBLE) END) AS v FROM wt WHERE len(tok) >= 1
), vocab AS (
  SELECT word, arg_max(v, line_no) AS vector FROM wp
  WHERE len(v) = 100 AND len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  GROUP BY word
), stop AS (
  SELECT DISTINCT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
  FROM stopword_lines
), tok AS (
  SELECT DISTINCT unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS word FROM search_requests
)
SELECT t.word, v.vector IS NOT NULL AS found, v.vector FROM tok t LEFT JOIN vocab v USING (word)
