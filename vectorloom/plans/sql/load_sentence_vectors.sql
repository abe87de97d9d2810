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
)
SELECT id, sentence, vector_text, vec AS vector, coalesce(is_valid, false) AS is_valid FROM valid
