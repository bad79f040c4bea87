-- Per feed, the message key with the most distinct records and its share.
SELECT * FROM (
  WITH d AS (SELECT DISTINCT topic, partition_id, offset_id, msg_key FROM review_feed),
  k AS (SELECT topic, msg_key, count(*) AS n FROM d WHERE msg_key IS NOT NULL GROUP BY ALL),
  tot AS (SELECT count(*) AS total FROM d)
  SELECT topic, msg_key AS top_key, n AS key_records, n / total AS share FROM k, tot
  ORDER BY n DESC, msg_key LIMIT 1)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT topic, partition_id, offset_id, msg_key FROM behaviour_feed),
  k AS (SELECT topic, msg_key, count(*) AS n FROM d WHERE msg_key IS NOT NULL GROUP BY ALL),
  tot AS (SELECT count(*) AS total FROM d)
  SELECT topic, msg_key AS top_key, n AS key_records, n / total AS share FROM k, tot
  ORDER BY n DESC, msg_key LIMIT 1)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT topic, partition_id, offset_id, msg_key FROM comment_feed),
  k AS (SELECT topic, msg_key, count(*) AS n FROM d WHERE msg_key IS NOT NULL GROUP BY ALL),
  tot AS (SELECT count(*) AS total FROM d)
  SELECT topic, msg_key AS top_key, n AS key_records, n / total AS share FROM k, tot
  ORDER BY n DESC, msg_key LIMIT 1)
UNION ALL
SELECT * FROM (
  WITH d AS (SELECT DISTINCT topic, partition_id, offset_id, msg_key FROM contact_feed),
  k AS (SELECT topic, msg_key, count(*) AS n FROM d WHERE msg_key IS NOT NULL GROUP BY ALL),
  tot AS (SELECT count(*) AS total FROM d)
  SELECT topic, msg_key AS top_key, n AS key_records, n / total AS share FROM k, tot
  ORDER BY n DESC, msg_key LIMIT 1)
