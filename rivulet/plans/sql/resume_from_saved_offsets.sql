-- Records at or after each partition's saved offset (end of records before 2024-03-16; 0 if none).
WITH saved AS (SELECT partition_id, max(offset_id) + 1 AS start_offset FROM behaviour_feed
               WHERE broker_ts < TIMESTAMPTZ '2024-03-16 00:00:00+00' GROUP BY partition_id),
r AS (SELECT DISTINCT partition_id, offset_id FROM behaviour_feed)
SELECT r.partition_id, r.offset_id FROM r LEFT JOIN saved s USING (partition_id)
WHERE r.offset_id >= coalesce(s.start_offset, 0)
