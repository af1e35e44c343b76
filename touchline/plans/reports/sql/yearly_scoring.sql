-- Rounded scoring figures per year, for all tournaments together and for each major.
-- uses: named_match_facts
SELECT selection, year, count(*) AS matches, count(*) FILTER (home_margin = 0) AS draws,
       round_even(100 * draws / matches * 100, 0) / 100 AS draw_pct,
       round_even(sum(goals) / matches * 100, 0) / 100 AS avg_goals,
       round_even(sum(abs(home_margin)) / matches * 100, 0) / 100 AS avg_goal_diff
FROM (
    SELECT *, 'All' AS selection FROM named_match_facts
    UNION ALL
    SELECT *, tournament_name FROM named_match_facts WHERE is_major
)
GROUP BY selection, year
