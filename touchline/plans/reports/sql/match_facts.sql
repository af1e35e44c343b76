-- Every stored match with its tournament's name, if known, and the figures that reports use.
SELECT m.*, t.tournament_name,
       t.tournament_name IN ('FIFA World Cup', 'UEFA Euro', 'Copa América', 'AFC Asian Cup', 'Gold Cup',
                             'African Cup of Nations') AS is_major,
       year(match_date)::int AS year,
       home_team_score::bigint + away_team_score AS goals,
       home_team_score::bigint - away_team_score AS home_margin,
       home_team_rating::bigint - away_team_rating AS home_lead,
       match_date BETWEEN DATE '2000-01-01' AND DATE '2026-02-28' AND home_lead IS NOT NULL AS is_rated
FROM stored_matches m LEFT JOIN stored_tournaments t USING (tournament_id)
