-- uses: match_facts
SELECT year, count(*) AS matches, count(*) FILTER (home_margin = 0) AS draws, avg(goals) AS avg_goals,
       avg(abs(home_margin)) AS avg_goal_diff, draws / matches AS draw_share
FROM match_facts
GROUP BY year
