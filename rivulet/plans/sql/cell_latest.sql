-- Every cell with its newest version and value (ties: larger value, nulls last).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn
           FROM word_cells)
SELECT row_key, family, qualifier, version, cell_value FROM r WHERE rn = 1
