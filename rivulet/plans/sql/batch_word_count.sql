-- Space-separated comment word counts per 3-second batch.
WITH rec AS (SELECT DISTINCT * FROM comment_feed WHERE msg_value IS NOT NULL),
w AS (SELECT to_timestamp((epoch_us(broker_ts) // 1000) // 3000 * 3) AS batch_start, unnest(CASE WHEN msg_value = '' THEN [''] WHEN regexp_replace(msg_value, ' +$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(msg_value, ' +$', ''), ' ') END) AS word FROM rec)
SELECT batch_start, word, count(*) AS cnt FROM w GROUP BY ALL
