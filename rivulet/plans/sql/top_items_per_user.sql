-- Per user, the five items with the most events.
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
c AS (SELECT user_id, item, count(*) AS events FROM ev GROUP BY user_id, item),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY events DESC, item ASC) AS rnk FROM c)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, item, events FROM r WHERE rnk <= 5
