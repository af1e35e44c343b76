-- uses: load_warehouse, build_countries, build_tournaments
SELECT match_id, match_date, h.country_id AS home_team_id, a.country_id AS away_team_id,
       home_team_score, away_team_score, tournament_id,
       l.country_id AS location_country_id, w.country_id AS winner_id,
       home_team_rating, away_team_rating
FROM load_warehouse
JOIN build_tournaments USING (tournament_name)
JOIN build_countries h ON h.country_name = home_team
JOIN build_countries a ON a.country_name = away_team
JOIN build_countries l ON l.country_name = match_location
LEFT JOIN build_countries w ON w.country_name = winner
