WITH t AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS tok FROM word_vector_lines WHERE line_no > 1
), p AS (
  SELECT line_no, tok[1] AS word,
         list_transform(tok[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR lower(x) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')
              THEN TRY_CAST(x AS DOUBLE) END) AS v
  FROM t WHERE len(tok) >= 1
)
SELECT word, arg_max(v, line_no) AS vector, max(line_no) AS line_no
FROM p
WHERE len(v) = 100 AND len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
GROUP BY word
