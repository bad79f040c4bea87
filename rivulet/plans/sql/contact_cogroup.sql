-- Per name, its sorted addresses and phones.
WITH rec AS (SELECT DISTINCT * FROM contact_feed),
f AS (SELECT *, CASE WHEN msg_value IS NULL THEN NULL
                     WHEN msg_value = '' THEN ['']
                     WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
      FROM rec),
c AS (SELECT partition_id, offset_id, broker_ts, fields[1] AS name, fields[2] AS payload,
             CASE fields[3] WHEN '0' THEN 'address' WHEN '1' THEN 'phone' END AS kind
      FROM f WHERE len(fields) >= 3)
SELECT name, coalesce(list_sort(list(payload) FILTER (WHERE kind = 'address')), []) AS addresses,
       coalesce(list_sort(list(payload) FILTER (WHERE kind = 'phone')), []) AS phones
FROM c WHERE kind IS NOT NULL GROUP BY name
