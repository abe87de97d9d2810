WITH u AS (
  SELECT upload_id, any_value(file_name) AS file_name, any_value(content) AS content, any_value(received_at) AS received_at
  FROM upload_requests GROUP BY upload_id
), b AS (
  SELECT *, regexp_extract(file_name, '([^/\\]*)$', 1) AS basename FROM u
), pre AS (
  SELECT *, CASE WHEN file_name IS NULL OR content IS NULL THEN 'no_file' WHEN basename = '' THEN 'empty_name' END AS pre,
         '/store/images/' || basename AS target
  FROM b
), cand AS (
  SELECT * FROM pre WHERE pre IS NULL AND target NOT IN (SELECT path FROM store_listing)
), win AS (
  SELECT target, arg_min(upload_id, (received_at, upload_id)) AS winner FROM cand GROUP BY target
)
SELECT p.upload_id, p.basename,
       CASE WHEN p.pre IS NOT NULL THEN p.pre WHEN w.winner = p.upload_id THEN 'stored' ELSE 'exists' END AS status,
       CASE WHEN p.pre IS NULL AND w.winner = p.upload_id THEN p.target END AS stored_path,
       CAST(octet_length(p.content) AS BIGINT) AS length
FROM pre p LEFT JOIN win w ON p.target = w.target AND p.pre IS NULL
