-- uses: match_facts
SELECT (year // 10 * 10)::int AS decade,
       CASE WHEN location_country_id IS NULL THEN 'unknown' WHEN location_country_id = home_team_id THEN 'home'
            WHEN location_country_id = away_team_id THEN 'away' ELSE 'neutral' END AS venue,
       count(*) AS matches, count(*) FILTER (home_margin > 0) AS home_wins,
       count(*) FILTER (home_margin = 0) AS draws, count(*) FILTER (home_margin < 0) AS away_wins,
       avg(home_team_score) AS avg_home_goals, avg(away_team_score) AS avg_away_goals
FROM match_facts
GROUP BY ALL
