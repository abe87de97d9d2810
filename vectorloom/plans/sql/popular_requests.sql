WITH r AS (
  SELECT query_id, any_value(sentence) AS sentence, any_value(asked_at) AS asked_at
  FROM search_requests WHERE sentence IS NOT NULL GROUP BY query_id
), k AS (
  SELECT CAST(asked_at AS DATE) AS day,
         trim(regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS sentence_key, sentence
  FROM r
), c AS (
  SELECT day, sentence_key, count(*) AS n_requests, count(DISTINCT sentence) AS n_variants FROM k GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, sentence_key) AS rank FROM c
)
SELECT day, CAST(rank AS INTEGER) AS rank, sentence_key, n_requests, n_variants FROM ranked WHERE rank <= 10
