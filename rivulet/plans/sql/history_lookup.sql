-- Stored history of every user with events, if live at 2024-03-01, with non-positive entries removed.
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
users AS (SELECT DISTINCT user_id FROM ev),
live AS (SELECT user_id, list_filter(history, lambda e: e.ts > 0) AS history FROM user_history
         WHERE expires_at > TIMESTAMPTZ '2024-03-01 00:00:00+00')
SELECT u.user_id, l.history FROM users u LEFT JOIN live l USING (user_id)
