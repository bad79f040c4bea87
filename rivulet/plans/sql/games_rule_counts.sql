-- Every game with its number of active rules.
WITH cur AS (SELECT * FROM alarm_rules QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY revision DESC) = 1),
act AS (SELECT game_id, count(DISTINCT rule_id) AS n FROM cur WHERE state = 0 GROUP BY game_id)
SELECT g.game_id, g.game_name, g.monitored, coalesce(a.n, 0) AS active_rules FROM games g LEFT JOIN act a USING (game_id)
