-- Newest count per row key after writing 2-second comment word counts as cell puts.
WITH rec AS (SELECT DISTINCT * FROM comment_feed WHERE msg_value IS NOT NULL),
w AS (SELECT (epoch_us(broker_ts) // 1000) // 2000 * 2000 AS b, unnest(string_split(msg_value, ' ')) AS word FROM rec),
puts AS (SELECT word AS row_key, b + 2000 AS version, CAST(count(*) AS VARCHAR) AS cell_value, 1 AS put
         FROM w WHERE word <> '' GROUP BY word, b),
pool AS (SELECT * FROM puts
         UNION ALL SELECT row_key, version, cell_value, 0 FROM word_cells WHERE family = 'cf' AND qualifier = 'count'),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC, put DESC, cell_value DESC NULLS LAST) AS rn
      FROM pool)
SELECT row_key, cell_value, version FROM r WHERE rn = 1
