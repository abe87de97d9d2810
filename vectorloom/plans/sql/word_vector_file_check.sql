WITH t AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS tok FROM word_vector_lines
), p AS (
  SELECT line_no, tok,
         list_transform(tok[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(x AS DOUBLE) END) AS v
  FROM t
), s AS (
  SELECT line_no, CASE WHEN line_no = 1 THEN NULL ELSE tok[1] END AS word,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN len(tok) <= 2 THEN 'short'
              WHEN len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_number'
              WHEN len(v) <> 100 THEN 'wrong_length'
              ELSE 'ok' END AS status,
         CAST(CASE WHEN line_no = 1 THEN 0 ELSE greatest(len(tok) - 1, 0) END AS INTEGER) AS n_values
  FROM p
)
SELECT s.line_no, s.word,
       CASE WHEN s.status = 'ok' AND EXISTS (SELECT 1 FROM s s2 WHERE s2.word = s.word AND s2.status = 'ok'
                                             AND s2.line_no > s.line_no) THEN 'superseded' ELSE s.status END AS status,
       s.n_values
FROM s
