-- Space-separated words over all log lines (trailing empty tokens dropped; '' for an empty line).
WITH t AS (SELECT CASE WHEN line = '' THEN ['']
                       WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS words FROM app_logs)
SELECT word, count(*) AS cnt FROM (SELECT unnest(words) AS word FROM t) GROUP BY word
