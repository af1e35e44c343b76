-- uses: clean_results
SELECT match_date, home_team, away_team, home_team_score, away_team_score, tournament,
       src_seq AS last_seq, count(*) OVER fixture AS deliveries
FROM clean_results
WINDOW fixture AS (PARTITION BY match_date, home_team, away_team)
QUALIFY src_seq = max(src_seq) OVER fixture
