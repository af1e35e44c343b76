-- uses: clean_and_enrich
SELECT src_seq, match_date, home_team, away_team, home_team_rating, away_team_rating FROM clean_and_enrich
