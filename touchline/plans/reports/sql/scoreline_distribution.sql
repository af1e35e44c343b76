SELECT *, matches / sum(matches) OVER (PARTITION BY decade) AS share
FROM (
    SELECT (year(match_date) // 10 * 10)::int AS decade,
           greatest(home_team_score, away_team_score) AS high_score,
           least(home_team_score, away_team_score) AS low_score, count(*) AS matches
    FROM stored_matches
    GROUP BY ALL
)
