-- The store after removing the newest version of every cf:last_batch cell.
WITH del AS (SELECT row_key, max(version) AS version FROM word_cells
             WHERE family = 'cf' AND qualifier = 'last_batch' GROUP BY row_key),
rest AS (SELECT c.* FROM word_cells c
         WHERE NOT EXISTS (SELECT 1 FROM del d WHERE d.row_key = c.row_key AND c.family = 'cf'
                           AND c.qualifier = 'last_batch' AND d.version = c.version)),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn FROM rest)
SELECT row_key, family, qualifier, version, cell_value FROM r WHERE rn = 1
