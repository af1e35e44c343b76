-- uses: clean_results, clean_ratings
SELECT row_number() OVER (ORDER BY country_name) AS country_id, country_name
FROM (
    SELECT unnest([home_team, away_team, match_location]) AS country_name FROM clean_results
    UNION
    SELECT country FROM clean_ratings
)
