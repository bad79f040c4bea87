-- Every known cell whose newest value is not null, with its newest version.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn FROM word_cells)
SELECT row_key, family, qualifier, version, cell_value FROM r
WHERE rn = 1 AND cell_value IS NOT NULL
  AND (family, qualifier) IN (('cf', 'count'), ('cf', 'last_batch'), ('meta', 'first_seen'), ('meta', 'source'))
