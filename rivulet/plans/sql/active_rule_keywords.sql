-- One row per keyword of each active rule's current revision.
WITH cur AS (SELECT * FROM alarm_rules QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY revision DESC) = 1),
act AS (SELECT * FROM cur WHERE state = 0 AND threshold > 0 AND words IS NOT NULL),
k AS (SELECT rule_id, unnest(string_split(words, ' ')) AS keyword, game_id, rule_name, rule_type, threshold FROM act)
SELECT DISTINCT rule_id, keyword, game_id, rule_name, rule_type, threshold FROM k WHERE keyword <> ''
