-- Identical whole comment lines per 20-second window sliding every 10 seconds.
WITH rec AS (SELECT DISTINCT * FROM comment_feed WHERE msg_value IS NOT NULL),
w AS (SELECT msg_value AS line, unnest([(epoch_us(broker_ts) // 1000) // 10000 * 10, (epoch_us(broker_ts) // 1000) // 10000 * 10 - 10]) AS s FROM rec)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 20) AS window_end, line, count(*) AS cnt FROM w GROUP BY ALL
