-- uses: daily_ratings
SELECT match_id, match_date, home_team_rating AS old_home_rating, h.rating AS new_home_rating,
       away_team_rating AS old_away_rating, a.rating AS new_away_rating
FROM stored_matches m
ASOF LEFT JOIN daily_ratings h ON h.country_id = m.home_team_id AND h.rating_date <= m.match_date
ASOF LEFT JOIN daily_ratings a ON a.country_id = m.away_team_id AND a.rating_date <= m.match_date
WHERE home_team_rating IS DISTINCT FROM h.rating OR away_team_rating IS DISTINCT FROM a.rating
