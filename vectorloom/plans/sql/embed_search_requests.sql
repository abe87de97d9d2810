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
), req AS (
  SELECT query_id, any_value(sentence) AS sentence FROM search_requests WHERE sentence IS NOT NULL GROUP BY query_id
), tok AS (
  SELECT query_id, unnest(regexp_extract_all(sentence, '[\p{L}\p{N}]+')) AS word FROM req
), fl AS (
  SELECT tok.*, stop.word IS NOT NULL AS is_stop, vocab.vector AS vector
  FROM tok LEFT JOIN stop ON tok.word = stop.word LEFT JOIN vocab ON tok.word = vocab.word
), counts AS (
  SELECT query_id, count(word) AS n_tokens, count(*) FILTER (WHERE is_stop) AS n_stop,
         count(*) FILTER (WHERE NOT is_stop AND vector IS NOT NULL) AS n_known
  FROM fl GROUP BY ALL
), comp AS (
  SELECT query_id, i, sum(vector[i + 1]) AS s, count(*) AS n
  FROM fl, range(100) r(i) WHERE NOT is_stop AND vector IS NOT NULL GROUP BY ALL
), emb AS (
  SELECT query_id, list(s / n ORDER BY i) AS vector FROM comp GROUP BY ALL
)
SELECT r.query_id, coalesce(e.vector, list_transform(range(100), lambda i: 0.0::DOUBLE)) AS vector
FROM req r LEFT JOIN emb e USING (query_id)
