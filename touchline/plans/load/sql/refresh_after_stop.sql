-- uses: build_countries, build_tournaments, clean_and_enrich, clean_ratings
SELECT 'countries' AS table_name, count(*) AS row_count,
       coalesce(sum(length(country_name)), 0)::bigint AS control_total
FROM build_countries
UNION ALL
SELECT 'tournaments', count(*), coalesce(sum(length(tournament_name)), 0)::bigint FROM build_tournaments
UNION ALL
SELECT 'matches', count(*),
       coalesce(sum(list_sum([home_team_score, away_team_score, home_team_rating, away_team_rating])), 0)::bigint
FROM clean_and_enrich
UNION ALL
SELECT 'ratings', count(*), coalesce(sum(rating), 0)::bigint FROM clean_ratings
