-- After each daily batch, the running event total of every item seen so far.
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
c AS (SELECT item, CAST(timezone('UTC', broker_ts) AS DATE) AS day, count(*) AS cnt FROM ev GROUP BY ALL),
days AS (SELECT DISTINCT day FROM c),
firsts AS (SELECT item, min(day) AS first_day FROM c GROUP BY item)
SELECT d.day, f.item, CAST((SELECT sum(cnt) FROM c WHERE c.item = f.item AND c.day <= d.day) AS BIGINT) AS total
FROM days d JOIN firsts f ON d.day >= f.first_day
