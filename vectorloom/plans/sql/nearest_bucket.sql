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
), parsed AS (
  SELECT id, sentence, vector AS vector_text,
         list_transform(regexp_extract_all(vector, '[^\[\],\s]+'), lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') OR lower(x) IN ('nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity') THEN TRY_CAST(x AS DOUBLE) END) AS vec
  FROM sentence_vector_rows
), valid AS (
  SELECT *, vec IS NOT NULL AND len(vec) = 100
            AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS is_valid
  FROM parsed
), idx AS (
  SELECT DISTINCT id, sentence, vector_text, vec FROM valid WHERE is_valid
), piv AS (
  SELECT arg_min(vec, (md5(id || ':' || sentence), vector_text)) AS p
  FROM idx WHERE len(list_filter(vec, lambda x: x <> 0)) > 0
), hashed AS (
  SELECT idx.*, CAST(floor(list_reduce(list_transform(range(100), lambda i: vec[i + 1] * p[i + 1]), lambda a, b: a + b) / 0.002) AS BIGINT) AS hash_code
  FROM idx, piv
), dir AS (SELECT DISTINCT hash_code FROM hashed), req AS (
  SELECT query_id, any_value(sentence) AS sentence FROM search_requests WHERE sentence IS NOT NULL GROUP BY query_id
), tok AS (
  SELECT query_id, unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS word FROM req
), used AS (
  SELECT tok.query_id, vocab.vector FROM tok JOIN vocab ON tok.word = vocab.word
  WHERE tok.word NOT IN (SELECT word FROM stop)
), comp AS (
  SELECT query_id, i, sum(vector[i + 1]) AS s, count(*) AS n FROM used, range(100) r(i) GROUP BY ALL
), emb AS (SELECT query_id, list(s / n ORDER BY i) AS vector FROM comp GROUP BY query_id
), qv AS (
  SELECT r.query_id, coalesce(e.vector, list_transform(range(100), lambda i: 0.0::DOUBLE)) AS qvec
  FROM req r LEFT JOIN emb e USING (query_id)
), qh AS (
  SELECT query_id, CAST(floor(list_reduce(list_transform(range(100), lambda i: qvec[i + 1] * p[i + 1]), lambda a, b: a + b) / 0.002) AS BIGINT) AS h
  FROM qv, piv
)
SELECT query_id, h AS hash_code, arg_min(d.hash_code, (abs(d.hash_code - h), d.hash_code)) AS start_code
FROM qh, dir d GROUP BY query_id, h
