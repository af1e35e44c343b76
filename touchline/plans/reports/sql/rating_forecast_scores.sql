-- uses: match_facts
SELECT year, count(*) AS matches,
       avg(pow((sign(home_margin) + 1) / 2 - 1 / (1 + pow(10, -home_lead / 400)), 2)) AS mean_squared_error,
       avg(pow(sign(home_margin) / 2, 2)) AS baseline_error,
       count(*) FILTER (home_margin <> 0 AND home_lead <> 0) AS decided,
       count(*) FILTER (sign(home_margin) * sign(home_lead) = 1) / nullif(decided, 0) AS hit_rate
FROM match_facts
WHERE home_team_rating > 0 AND away_team_rating > 0
GROUP BY year
