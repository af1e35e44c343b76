-- uses: match_facts
WITH starts AS (
    SELECT tournament_name, match_date AS first_date
    FROM (SELECT DISTINCT tournament_name, match_date FROM match_facts)
    QUALIFY coalesce(match_date - lag(match_date) OVER (PARTITION BY tournament_name ORDER BY match_date) > 90, true)
)
SELECT m.tournament_name, first_date, max(match_date) AS last_date, count(*) AS matches,
       length(list_distinct(list(home_team_id) || list(away_team_id))) AS teams,
       avg(goals) AS avg_goals, median(abs(home_lead)::double) AS median_elo_gap
FROM match_facts m ASOF JOIN starts s ON s.tournament_name = m.tournament_name AND first_date <= match_date
GROUP BY 1, 2
