-- Per game, review and page counts (null when none).
WITH rec AS (SELECT DISTINCT * FROM review_feed),
j AS (SELECT *, msg_value IS NOT NULL AND json_valid(msg_value) AS valid FROM rec),
t AS (SELECT *, CASE WHEN valid THEN json_type(msg_value) END AS kind,
             CASE WHEN valid THEN json_type(msg_value, '$.gameId') END AS gkind,
             CASE WHEN valid THEN json_type(msg_value, '$.review') END AS rkind FROM j),
v AS (SELECT *, CASE WHEN kind = 'OBJECT' THEN msg_value ->> '$.gameId' END AS gid,
             CASE WHEN kind = 'OBJECT' THEN msg_value ->> '$.review' END AS rev FROM t),
s AS (SELECT *, CASE WHEN NOT valid THEN 'bad_json'
                     WHEN kind <> 'OBJECT' THEN 'not_object'
                     WHEN gkind IS DISTINCT FROM 'VARCHAR' OR rkind IS DISTINCT FROM 'VARCHAR' THEN 'bad_fields'
                     WHEN NOT regexp_full_match(gid, '[0-9]+') OR TRY_CAST(gid AS INTEGER) IS NULL THEN 'bad_game_id'
                     WHEN NOT regexp_matches(rev, '[^\x00-\x20]') THEN 'blank_review'
                     ELSE 'ok' END AS status FROM v),
acc AS (SELECT partition_id, offset_id, broker_ts, CAST(gid AS INTEGER) AS game_id, rev AS review FROM s WHERE status = 'ok'),
rv AS (SELECT game_id, count(*) AS reviews FROM acc GROUP BY game_id),
pg AS (SELECT game_id, count(*) AS pages FROM review_pages GROUP BY game_id)
SELECT coalesce(rv.game_id, pg.game_id) AS game_id, rv.reviews, pg.pages FROM rv FULL JOIN pg USING (game_id)
