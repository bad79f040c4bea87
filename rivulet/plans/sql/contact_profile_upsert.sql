-- Per name, the latest address and phone in arrival order.
WITH rec AS (SELECT DISTINCT * FROM contact_feed),
f AS (SELECT *, CASE WHEN msg_value IS NULL THEN NULL
                     WHEN msg_value = '' THEN ['']
                     WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
      FROM rec),
c AS (SELECT partition_id, offset_id, broker_ts, fields[1] AS name, fields[2] AS payload,
             CASE fields[3] WHEN '0' THEN 'address' WHEN '1' THEN 'phone' END AS kind
      FROM f WHERE len(fields) >= 3),
o AS (SELECT *, row_number() OVER (PARTITION BY name, kind ORDER BY broker_ts DESC, partition_id DESC, offset_id DESC) AS rn
      FROM c WHERE kind IS NOT NULL)
SELECT name, max(payload) FILTER (WHERE kind = 'address' AND rn = 1) AS address,
       max(payload) FILTER (WHERE kind = 'phone' AND rn = 1) AS phone, max(broker_ts) AS updated_at
FROM o GROUP BY name
