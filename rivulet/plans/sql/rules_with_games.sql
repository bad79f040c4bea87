-- Each rule's current revision with its game's stored name and flag.
WITH cur AS (SELECT * FROM alarm_rules QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY revision DESC) = 1)
SELECT c.rule_id, c.revision, c.game_id, c.game_name AS rule_game_name, g.game_name, g.monitored
FROM cur c LEFT JOIN games g USING (game_id)
