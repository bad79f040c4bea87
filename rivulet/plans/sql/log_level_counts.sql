-- Lines per host, file and raw level field (text before the first tab).
SELECT host, file_name, string_split(line, chr(9))[1] AS log_level, count(*) AS cnt FROM app_logs GROUP BY ALL
