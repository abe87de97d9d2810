WITH t AS (
  SELECT line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS tok FROM word_vector_lines
), p AS (SELECT line_no, list_transform(tok[2:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(x) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN TRY_CAST(x AS DOUBLE) END) AS v FROM t),
q AS (SELECT line_no, v, len(v) = 100 AND len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS ok FROM p)
SELECT line_no, CASE WHEN ok THEN v ELSE list_transform(range(100), lambda i: 0.0::DOUBLE) END AS vector, NOT ok AS is_filled
FROM q
