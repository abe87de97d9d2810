WITH u AS (SELECT upload_id, any_value(file_name) AS file_name FROM upload_requests GROUP BY upload_id)
SELECT upload_id, file_name,
       CASE WHEN file_name IS NULL THEN 'no_file'
            WHEN file_name = '' THEN 'empty_name'
            WHEN NOT contains(file_name, '.')
                 OR lower(regexp_extract(file_name, '([^.]*)$', 1)) NOT IN ('png', 'jpg', 'jpeg', 'gif') THEN 'bad_extension'
            ELSE 'ok' END AS status
FROM u
