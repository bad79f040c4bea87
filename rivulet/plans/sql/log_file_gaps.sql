-- Host and file pairs over all known hosts and files with no line.
SELECT h.host, f.file_name
FROM (SELECT DISTINCT host FROM app_logs) h, (SELECT DISTINCT file_name FROM app_logs) f
WHERE NOT EXISTS (SELECT 1 FROM app_logs a WHERE a.host = h.host AND a.file_name = f.file_name)
