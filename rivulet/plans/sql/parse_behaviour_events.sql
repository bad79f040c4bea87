-- Every distinct behaviour record with its parse status and typed fields.
WITH rec AS (SELECT DISTINCT * FROM behaviour_feed),
f AS (
  SELECT partition_id, offset_id, msg_value,
         CASE WHEN msg_value IS NULL THEN NULL
              WHEN msg_value = '' THEN ['']
              WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
  FROM rec),
s AS (
  SELECT *, CASE WHEN msg_value IS NULL OR msg_value = '' THEN 'no_value'
                 WHEN len(fields) < 3 THEN 'too_few_fields'
                 WHEN NOT (regexp_full_match(fields[1], '-?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL) THEN 'bad_ts'
                 WHEN NOT (regexp_full_match(fields[3], '-?[0-9]+') AND TRY_CAST(fields[3] AS BIGINT) IS NOT NULL) THEN 'bad_item'
                 ELSE 'ok' END AS status
  FROM f)
SELECT partition_id, offset_id, status,
       CASE WHEN status = 'ok' THEN CAST(fields[1] AS BIGINT) END AS ts_ms,
       CASE WHEN status = 'ok' THEN fields[2] END AS user_id,
       CASE WHEN status = 'ok' THEN CAST(fields[3] AS BIGINT) END AS item
FROM s
