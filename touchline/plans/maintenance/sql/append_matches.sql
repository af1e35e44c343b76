WITH checked AS (
    SELECT *, CASE
        WHEN match_id IS NULL OR match_date IS NULL OR home_team_id IS NULL OR away_team_id IS NULL
          OR home_team_score IS NULL OR away_team_score IS NULL THEN 'missing_value'
        WHEN home_team_id NOT IN (SELECT country_id FROM stored_countries)
          OR away_team_id NOT IN (SELECT country_id FROM stored_countries)
          OR location_country_id NOT IN (SELECT country_id FROM stored_countries)
          OR winner_id NOT IN (SELECT country_id FROM stored_countries)
          OR (tournament_id IS NOT NULL AND tournament_id NOT IN (SELECT tournament_id FROM stored_tournaments))
            THEN 'unknown_reference'
        WHEN match_id IN (SELECT match_id FROM stored_matches) THEN 'id_taken'
    END AS fault
    FROM (SELECT DISTINCT * FROM staged_matches)
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(count(*) FILTER (fault IS NULL) OVER (PARTITION BY match_id) > 1,
                          'id_conflict', 'appended')) AS status
FROM checked
