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
), comp AS (
  SELECT id, i, avg(vec[i + 1]) AS m FROM idx, range(100) r(i)
  WHERE len(list_filter(vec, lambda x: x <> 0)) > 0 GROUP BY ALL
), docs AS (
  SELECT id, list(round(m, 12) ORDER BY i) AS vec FROM comp GROUP BY id
), sizes AS (
  SELECT id, count(*) AS n FROM idx WHERE len(list_filter(vec, lambda x: x <> 0)) > 0 GROUP BY id
), ranked AS (
  SELECT a.id, b.id AS related_id, list_distance(a.vec, b.vec) AS distance,
         row_number() OVER (PARTITION BY a.id ORDER BY list_distance(a.vec, b.vec), b.id) AS rank
  FROM docs a JOIN docs b ON a.id <> b.id
)
SELECT id, CAST(rank AS INTEGER) AS rank, related_id, distance, n AS n_sentences
FROM ranked JOIN sizes USING (id) WHERE rank <= 5
