-- Distinct trimmed dictionary words and their position in ascending code-point order.
WITH w AS (SELECT DISTINCT regexp_replace(regexp_replace(word, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS word
           FROM dict_words)
SELECT CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS position, word FROM w WHERE word <> ''
