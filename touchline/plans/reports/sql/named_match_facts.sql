-- The matches whose teams and tournament are all known.
-- uses: match_facts
SELECT m.*, home.country_name AS home_team, away.country_name AS away_team
FROM match_facts m
JOIN stored_countries home ON home.country_id = m.home_team_id
JOIN stored_countries away ON away.country_id = m.away_team_id
WHERE tournament_name IS NOT NULL
