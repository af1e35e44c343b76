-- uses: clean_results
SELECT src_seq, match_date,
       (SELECT min(country_id) FROM stored_countries WHERE country_name = home_team) AS home_team_id,
       (SELECT min(country_id) FROM stored_countries WHERE country_name = away_team) AS away_team_id,
       (SELECT min(tournament_id) FROM stored_tournaments WHERE tournament_name = tournament) AS tournament_id,
       (SELECT min(country_id) FROM stored_countries WHERE country_name = match_location) AS location_country_id,
       CASE WHEN home_team_score <> away_team_score
            THEN (SELECT min(country_id) FROM stored_countries WHERE country_name = match_winner) END AS winner_id
FROM clean_results
