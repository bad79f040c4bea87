-- Per arrival day: events, late and future events, worst lateness.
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
l AS (SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS day, (epoch_us(broker_ts) // 1000) - ts_ms AS lateness FROM ev)
SELECT day, count(*) AS events, count(*) FILTER (WHERE lateness > 3600000) AS late_events,
       count(*) FILTER (WHERE lateness < 0) AS future_events, max(lateness) AS max_lateness_ms
FROM l GROUP BY day
