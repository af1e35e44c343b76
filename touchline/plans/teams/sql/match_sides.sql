-- Every stored match twice, once from each team's point of view.
SELECT match_id, match_date, home_team_id AS team_id, away_team_id AS opponent_id,
       home_team_score AS scored, away_team_score AS conceded, away_team_rating AS opponent_rating
FROM stored_matches
UNION ALL
SELECT match_id, match_date, away_team_id, home_team_id, away_team_score, home_team_score, home_team_rating
FROM stored_matches
