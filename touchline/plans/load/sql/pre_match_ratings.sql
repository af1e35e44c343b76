-- uses: clean_results, daily_clean_ratings
SELECT src_seq, match_date, home_team, away_team,
       h.rating AS home_rating, h.rating_date AS home_rating_date,
       a.rating AS away_rating, a.rating_date AS away_rating_date
FROM clean_results m
ASOF LEFT JOIN daily_clean_ratings h ON h.country = m.home_team AND h.rating_date < m.match_date
ASOF LEFT JOIN daily_clean_ratings a ON a.country = m.away_team AND a.rating_date < m.match_date
