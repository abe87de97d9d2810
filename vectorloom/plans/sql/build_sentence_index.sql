WITH parsed AS (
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
  SELECT arg_min(vec, (md5(id || ':' || sentence), vector_text)) AS p,
         arg_min(id, (md5(id || ':' || sentence), vector_text)) AS pivot_id,
         arg_min(sentence, (md5(id || ':' || sentence), vector_text)) AS pivot_sentence
  FROM idx WHERE len(list_filter(vec, lambda x: x <> 0)) > 0
), hashed AS (
  SELECT idx.*, CAST(floor(list_reduce(list_transform(range(100), lambda i: vec[i + 1] * p[i + 1]), lambda a, b: a + b) / 0.002) AS BIGINT) AS hash_code
  FROM idx, piv
)
SELECT hash_code, count(*) AS n FROM hashed GROUP BY hash_code
