-- uses: named_match_facts
SELECT match_date, tournament_name, home_team, away_team, home_team_score, away_team_score,
       home_team_rating, away_team_rating
FROM named_match_facts
