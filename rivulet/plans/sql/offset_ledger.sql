-- Per 3-second batch and partition of the behaviour feed: first offset, exclusive end, records.
SELECT to_timestamp(floor((epoch_us(broker_ts) // 1000) / 3000) * 3) AS batch_start, topic, partition_id,
       min(offset_id) AS from_offset, max(offset_id) + 1 AS until_offset, count(DISTINCT offset_id) AS records
FROM behaviour_feed GROUP BY ALL
