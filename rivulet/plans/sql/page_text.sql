-- Stored pages without script and style blocks and tags, trimmed.
WITH a AS (SELECT page_id, regexp_replace(html, '(?is)<script[^>]*>.*?</script>', '', 'g') AS t FROM review_pages),
b AS (SELECT page_id, regexp_replace(t, '(?is)<style[^>]*>.*?</style>', '', 'g') AS t FROM a),
c AS (SELECT page_id, regexp_replace(t, '<[^>]+>', '', 'g') AS t FROM b)
SELECT page_id, regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM c
