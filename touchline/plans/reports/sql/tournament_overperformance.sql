-- uses: named_match_facts
SELECT tournament_name, if(side = 1, home_team, away_team) AS team, count(*) AS matches,
       sum((side * sign(home_margin) + 1) / 2) AS earned,
       sum(1 / (1 + pow(10, -side * home_lead / 400))) AS expected,
       earned / nullif(expected, 0) AS performance_ratio
FROM (SELECT *, unnest([1, -1]) AS side FROM named_match_facts)
WHERE is_rated AND is_major AND home_team_rating > 0 AND away_team_rating > 0 AND home_team_id <> away_team_id
GROUP BY 1, 2
HAVING matches >= 6
