-- One HTML card per (address, phone) pair of the same person.
WITH rec AS (SELECT DISTINCT * FROM contact_feed),
f AS (SELECT *, CASE WHEN msg_value IS NULL THEN NULL
                     WHEN msg_value = '' THEN ['']
                     WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
      FROM rec),
c AS (SELECT partition_id, offset_id, broker_ts, fields[1] AS name, fields[2] AS payload,
             CASE fields[3] WHEN '0' THEN 'address' WHEN '1' THEN 'phone' END AS kind
      FROM f WHERE len(fields) >= 3)
SELECT a.name, a.payload AS address, p.payload AS phone, '<h2>姓名：' || a.name || '</h2><p>地址：' || a.payload || '</p><p>电话：' || p.payload || '</p>' AS card
FROM c a JOIN c p ON a.name = p.name AND a.kind = 'address' AND p.kind = 'phone'
