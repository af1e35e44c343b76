-- uses: top_underdogs, tournament_competitiveness, rating_trends, top_ratings
-- uses: favorite_calibration, goal_trends, draw_rate_by_year, goals_by_tournament
SELECT 'top_underdogs' AS report, tournament_name AS series, underdog_team AS label, underdog_upset_pct AS value
FROM top_underdogs
UNION ALL SELECT 'tournament_competitiveness', NULL, tournament_name, median_elo_gap FROM tournament_competitiveness
UNION ALL SELECT 'rating_trends', country_name, rating_date::varchar, rating FROM rating_trends
UNION ALL SELECT 'top_ratings', NULL, country_name, rating FROM top_ratings
UNION ALL SELECT 'favorite_calibration', NULL, elo_gap_bin, fav_win_pct FROM favorite_calibration
UNION ALL SELECT 'goal_trends', selection || ': ' || metric, year::varchar, value FROM goal_trends
UNION ALL SELECT 'draw_rate_by_year', selection, year::varchar, draw_pct FROM draw_rate_by_year
UNION ALL SELECT 'goals_by_tournament', NULL, tournament_name, avg_goals FROM goals_by_tournament
