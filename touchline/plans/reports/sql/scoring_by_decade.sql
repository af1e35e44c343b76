-- uses: match_facts
SELECT grain, if(grain LIKE 'tournament%', tournament_name, 'All') AS tournament_name,
       if(grain LIKE '%decade', concat(year // 10 * 10, 's'), 'All') AS decade,
       count(*) AS matches, count(*) FILTER (home_margin = 0) AS draws,
       avg(goals) AS avg_goals, avg(abs(home_margin)) AS avg_goal_diff
FROM (
    SELECT *, unnest(['tournament_decade', 'tournament', 'decade', 'total']) AS grain
    FROM match_facts
    WHERE tournament_name IS NOT NULL
)
GROUP BY 1, 2, 3
