-- The newest cf:count value of every row key.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn
           FROM word_cells WHERE family = 'cf' AND qualifier = 'count')
SELECT row_key, cell_value, version FROM r WHERE rn = 1
