-- Each event with its UTC time text, day, month and day bounds.
WITH rec AS (SELECT DISTINCT * FROM behaviour_feed),
f AS (
  SELECT partition_id, offset_id, broker_ts, msg_value,
         CASE WHEN msg_value IS NULL THEN NULL
              WHEN msg_value = '' THEN ['']
              WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
  FROM rec),
ev AS (
  SELECT partition_id, offset_id, broker_ts, CAST(fields[1] AS BIGINT) AS ts_ms, fields[2] AS user_id,
         CAST(fields[3] AS BIGINT) AS item
  FROM f
  WHERE len(fields) >= 3
    AND regexp_full_match(fields[1], '-?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(fields[3], '-?[0-9]+') AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL),
t AS (SELECT partition_id, offset_id, make_timestamp(ts_ms * 1000) AS et FROM ev)
SELECT partition_id, offset_id, et AS event_time, strftime(et, '%Y-%m-%d %H:%M:%S') AS time_text,
       CAST(et AS DATE) AS day, strftime(et, '%Y%m') AS month,
       CAST(CAST(et AS DATE) AS TIMESTAMP) AS day_start,
       CAST(CAST(et AS DATE) AS TIMESTAMP) + INTERVAL 86400 SECOND AS day_end
FROM t
