-- uses: clean_results, daily_clean_ratings
SELECT m.*, h.rating AS home_team_rating, a.rating AS away_team_rating
FROM clean_results m
ASOF LEFT JOIN daily_clean_ratings h ON h.country = m.home_team AND h.rating_date <= m.match_date
ASOF LEFT JOIN daily_clean_ratings a ON a.country = m.away_team AND a.rating_date <= m.match_date
