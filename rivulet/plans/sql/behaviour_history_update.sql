-- Merge events into touched users' stored histories (now 2024-03-31, 72 h, 25 per item).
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
touched AS (SELECT DISTINCT user_id FROM ev),
pool AS (
  SELECT user_id, item, ts_ms AS ts FROM ev
  UNION ALL
  SELECT h.user_id, e.item, e.ts FROM user_history h JOIN touched t USING (user_id),
         LATERAL (SELECT unnest(h.history) AS e) x),
live AS (SELECT * FROM pool WHERE ts > 0 AND ts >= epoch_ms(TIMESTAMPTZ '2024-03-31 00:00:00+00') - 72 * 3600 * 1000),
kept AS (SELECT *, row_number() OVER (PARTITION BY user_id, item ORDER BY ts DESC) AS rn FROM live)
SELECT user_id, list_sort(list({'item': item, 'ts': ts})) AS history,
       TIMESTAMPTZ '2024-04-03 00:00:00+00' AS expires_at
FROM kept WHERE rn <= 25 GROUP BY user_id
