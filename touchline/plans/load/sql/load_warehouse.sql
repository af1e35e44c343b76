-- uses: clean_and_enrich
SELECT row_number() OVER (ORDER BY match_date, src_seq) AS match_id,
       match_date, home_team, away_team, home_team_score, away_team_score,
       tournament AS tournament_name, match_location,
       if(home_team_score <> away_team_score, match_winner, NULL) AS winner,
       home_team_rating, away_team_rating
FROM clean_and_enrich
