-- One row per row key with the newest value of each known column.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version DESC, cell_value DESC NULLS LAST) AS rn FROM word_cells),
n AS (SELECT * FROM r WHERE rn = 1)
SELECT row_key,
       max(cell_value) FILTER (WHERE family = 'cf' AND qualifier = 'count') AS cf_count,
       max(cell_value) FILTER (WHERE family = 'cf' AND qualifier = 'last_batch') AS cf_last_batch,
       max(cell_value) FILTER (WHERE family = 'meta' AND qualifier = 'first_seen') AS meta_first_seen,
       max(cell_value) FILTER (WHERE family = 'meta' AND qualifier = 'source') AS meta_source
FROM (SELECT DISTINCT row_key FROM word_cells) k LEFT JOIN n USING (row_key)
GROUP BY row_key
