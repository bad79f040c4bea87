-- Addresses full-outer-joined with phones on name.
WITH rec AS (SELECT DISTINCT * FROM contact_feed),
f AS (SELECT *, CASE WHEN msg_value IS NULL THEN NULL
                     WHEN msg_value = '' THEN ['']
                     WHEN regexp_replace(msg_value, '\t+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(msg_value, '\t+$', ''), chr(9)) END AS fields
      FROM rec),
c AS (SELECT fields[1] AS name, fields[2] AS payload,
             CASE fields[3] WHEN '0' THEN 'address' WHEN '1' THEN 'phone' END AS kind
      FROM f WHERE len(fields) >= 3),
a AS (SELECT name, payload AS address FROM c WHERE kind = 'address'),
p AS (SELECT name, payload AS phone FROM c WHERE kind = 'phone')
SELECT coalesce(a.name, p.name) AS name, a.address, p.phone FROM a FULL JOIN p ON a.name = p.name
