-- Newest cf:count of every trimmed dictionary word, null when none is stored.
WITH keys AS (SELECT DISTINCT regexp_replace(regexp_replace(word, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS row_key
              FROM dict_words),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn
      FROM word_cells WHERE family = 'cf' AND qualifier = 'count')
SELECT k.row_key, r.cell_value FROM keys k LEFT JOIN r ON r.row_key = k.row_key AND r.rn = 1
WHERE k.row_key <> ''
