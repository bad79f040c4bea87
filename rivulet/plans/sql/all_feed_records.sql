-- The four topic feeds as one table, duplicates kept.
SELECT topic, partition_id, offset_id, msg_key, msg_value, broker_ts FROM review_feed
UNION ALL SELECT topic, partition_id, offset_id, msg_key, msg_value, broker_ts FROM behaviour_feed
UNION ALL SELECT topic, partition_id, offset_id, msg_key, msg_value, broker_ts FROM comment_feed
UNION ALL SELECT topic, partition_id, offset_id, msg_key, msg_value, broker_ts FROM contact_feed
