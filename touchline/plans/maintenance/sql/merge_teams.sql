WITH moves AS (
    SELECT old.country_id AS old_id, min(new.country_id) AS new_id
    FROM (VALUES ('German DR', 'Germany'), ('Czechia Minor', 'Czech Republic'),
                 ('Outer Ireland', 'Republic of Ireland')) fixes(old_name, new_name)
    JOIN stored_countries old ON old.country_name = old_name
    JOIN stored_countries new ON new.country_name = new_name
    GROUP BY ALL
), pooled AS (
    SELECT coalesce(new_id, country_id) AS team_id, rating_date, arg_max(rating, rating_id) AS rating
    FROM stored_ratings LEFT JOIN moves ON old_id = country_id
    GROUP BY ALL
), rekeyed AS (
    SELECT * REPLACE (
        coalesce((SELECT new_id FROM moves WHERE old_id = home_team_id), home_team_id) AS home_team_id,
        coalesce((SELECT new_id FROM moves WHERE old_id = away_team_id), away_team_id) AS away_team_id,
        coalesce((SELECT new_id FROM moves WHERE old_id = location_country_id), location_country_id)
            AS location_country_id,
        coalesce((SELECT new_id FROM moves WHERE old_id = winner_id), winner_id) AS winner_id)
    FROM stored_matches
), rated AS (
    SELECT m.* REPLACE (
        if(home_team_id IN (SELECT new_id FROM moves), h.rating, home_team_rating) AS home_team_rating,
        if(away_team_id IN (SELECT new_id FROM moves), a.rating, away_team_rating) AS away_team_rating)
    FROM rekeyed m
    ASOF LEFT JOIN pooled h ON h.team_id = m.home_team_id AND h.rating_date <= m.match_date
    ASOF LEFT JOIN pooled a ON a.team_id = m.away_team_id AND a.rating_date <= m.match_date
)
SELECT rated.*, rated IS DISTINCT FROM stored_matches AS changed FROM rated JOIN stored_matches USING (match_id)
