WITH all_matches AS (
    SELECT * FROM stored_matches UNION ALL BY NAME SELECT * FROM staged_matches
), cells AS (
    SELECT 'countries' AS table_name, *
    FROM (SELECT COLUMNS(*)::varchar FROM stored_countries) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tournaments', *
    FROM (SELECT COLUMNS(*)::varchar FROM stored_tournaments) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'matches', *
    FROM (SELECT COLUMNS(*)::varchar FROM all_matches) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ratings', *
    FROM (SELECT COLUMNS(*)::varchar FROM stored_ratings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), rules AS (
    SELECT table_name, rule, unnest(column_names) AS column_name
    FROM (VALUES
        ('countries', 'not_null', ['country_id', 'country_name']),
        ('countries', 'unique', ['country_id']),
        ('countries', 'max_length', ['country_name']),
        ('tournaments', 'not_null', ['tournament_id', 'tournament_name']),
        ('tournaments', 'unique', ['tournament_id']),
        ('tournaments', 'max_length', ['tournament_name']),
        ('matches', 'not_null', ['match_id', 'match_date', 'home_team_id', 'away_team_id',
                                 'home_team_score', 'away_team_score']),
        ('matches', 'unique', ['match_id']),
        ('matches', 'foreign_key', ['home_team_id', 'away_team_id', 'tournament_id',
                                    'location_country_id', 'winner_id']),
        ('ratings', 'not_null', ['rating_id', 'rating', 'rating_date']),
        ('ratings', 'unique', ['rating_id']),
        ('ratings', 'foreign_key', ['country_id'])
    ) AS listed(table_name, rule, column_names)
), counted AS (
    SELECT table_name, column_name, count(*) - count(v) AS absent, count(v) - count(DISTINCT v) AS repeated,
           count(*) FILTER (length(v) > 100) AS too_long,
           count(v) FILTER (v NOT IN (SELECT country_id::varchar FROM stored_countries)) AS no_country,
           count(v) FILTER (v NOT IN (SELECT tournament_id::varchar FROM stored_tournaments)) AS no_tournament
    FROM cells
    GROUP BY table_name, column_name
)
SELECT table_name, rule, column_name,
       coalesce(CASE rule WHEN 'not_null' THEN absent WHEN 'unique' THEN repeated WHEN 'max_length' THEN too_long
                          ELSE if(column_name = 'tournament_id', no_tournament, no_country) END, 0) AS violations
FROM rules LEFT JOIN counted USING (table_name, column_name)
