-- uses: named_match_facts
SELECT tournament_name,
       row_number() OVER (PARTITION BY tournament_name
                          ORDER BY abs(home_lead) DESC, match_date, match_id)::int AS position,
       match_id, match_date,
       if(home_margin > 0, home_team, away_team) AS underdog_team,
       if(home_margin > 0, away_team, home_team) AS favorite_team,
       greatest(home_team_score, away_team_score) AS underdog_goals,
       least(home_team_score, away_team_score) AS favorite_goals,
       abs(home_lead)::int AS rating_gap
FROM named_match_facts
WHERE is_rated AND home_team_rating > 0 AND away_team_rating > 0 AND sign(home_margin) * home_lead <= -150
QUALIFY position <= 10
