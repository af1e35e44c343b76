-- uses: clean_results
SELECT match_date, team_a, team_b, count(*) AS copies, count(DISTINCT goals) AS scorelines,
       min(src_seq) AS first_seq, max(src_seq) AS last_seq
FROM (
    SELECT src_seq, match_date, home_team AS team_a, away_team AS team_b, [home_team_score, away_team_score] AS goals
    FROM clean_results
    UNION ALL
    SELECT src_seq, match_date, away_team, home_team, [away_team_score, home_team_score] FROM clean_results
)
WHERE team_a < team_b
GROUP BY ALL
HAVING copies >= 2
