-- Per feed: records, distinct records, replayed copies, null values, emptiness.
WITH c AS (
SELECT coalesce((SELECT min(topic) FROM review_feed), 'review_feed') AS topic, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT partition_id, offset_id FROM review_feed)) AS distinct_records,
       count(*) FILTER (WHERE msg_value IS NULL) AS null_values FROM review_feed
UNION ALL
SELECT coalesce((SELECT min(topic) FROM behaviour_feed), 'behaviour_feed') AS topic, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT partition_id, offset_id FROM behaviour_feed)) AS distinct_records,
       count(*) FILTER (WHERE msg_value IS NULL) AS null_values FROM behaviour_feed
UNION ALL
SELECT coalesce((SELECT min(topic) FROM comment_feed), 'comment_feed') AS topic, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT partition_id, offset_id FROM comment_feed)) AS distinct_records,
       count(*) FILTER (WHERE msg_value IS NULL) AS null_values FROM comment_feed
UNION ALL
SELECT coalesce((SELECT min(topic) FROM contact_feed), 'contact_feed') AS topic, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT partition_id, offset_id FROM contact_feed)) AS distinct_records,
       count(*) FILTER (WHERE msg_value IS NULL) AS null_values FROM contact_feed)
SELECT topic, records, distinct_records, records - distinct_records AS replayed, null_values, records = 0 AS is_empty FROM c
