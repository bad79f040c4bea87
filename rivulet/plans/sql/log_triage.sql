-- Lines whose level field is exactly [error] or [warn], with their fields.
WITH f AS (SELECT host, file_name, line_no,
                  CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
           FROM app_logs)
SELECT host, file_name, line_no, fields[1] AS log_level, fields[2] AS method, fields[3] AS content
FROM f WHERE len(fields) >= 3 AND fields[1] IN ('[error]', '[warn]')
