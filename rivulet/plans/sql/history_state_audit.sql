-- Per stored history: entries, non-positive times, entries over 25 per item, order, expiry at 2024-03-01.
WITH h AS (SELECT user_id, coalesce(history, []) AS hist, expires_at FROM user_history),
e AS (SELECT user_id, unnest(hist) AS en FROM h),
per_item AS (SELECT user_id, en.item AS item, count(*) AS n FROM e GROUP BY ALL),
over AS (SELECT user_id, sum(greatest(n - 25, 0)) AS n_over_cap FROM per_item GROUP BY user_id)
SELECT h.user_id, CAST(len(hist) AS INTEGER) AS n_entries,
       CAST(len(list_filter(hist, lambda x: x.ts <= 0)) AS INTEGER) AS n_nonpositive,
       CAST(coalesce(o.n_over_cap, 0) AS INTEGER) AS n_over_cap,
       list_sort(hist) = hist AS sorted,
       expires_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00' AS expired
FROM h LEFT JOIN over o USING (user_id)
