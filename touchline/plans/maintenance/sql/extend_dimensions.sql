-- uses: build_countries, build_tournaments
SELECT 'countries' AS dimension, country_id AS id, country_name AS name, false AS is_new FROM stored_countries
UNION ALL
SELECT 'tournaments', tournament_id, tournament_name, false FROM stored_tournaments
UNION ALL
SELECT 'countries',
       (SELECT coalesce(max(country_id), 0) FROM stored_countries) + row_number() OVER (ORDER BY country_name),
       country_name, true
FROM build_countries ANTI JOIN stored_countries USING (country_name)
UNION ALL
SELECT 'tournaments',
       (SELECT coalesce(max(tournament_id), 0) FROM stored_tournaments) + row_number() OVER (ORDER BY tournament_name),
       tournament_name, true
FROM build_tournaments ANTI JOIN stored_tournaments USING (tournament_name)
