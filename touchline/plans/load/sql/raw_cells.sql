-- Every text value of both raw inputs, one per row, with what it must be readable as.
SELECT *, coalesce(raw_value IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), true) AS is_missing
FROM (
    SELECT 'results' AS source, src_seq, unnest(range(9)) AS ordinal,
           unnest(['result_date', 'home_team', 'away_team', 'home_score', 'away_score',
                   'tournament', 'city', 'country', 'neutral']) AS column_name,
           unnest(['date', 'team', 'team', 'number', 'number', 'name', NULL, 'team', NULL]) AS kind,
           unnest([result_date, home_team, away_team, home_score, away_score,
                   tournament, city, country, neutral]) AS raw_value
    FROM raw_results
    UNION ALL
    SELECT 'ratings', src_seq, unnest(range(4)),
           unnest(['rating_date', 'team', 'rating', 'rating_change']),
           unnest(['date', 'team', 'number', NULL]),
           unnest([rating_date, team, rating, rating_change])
    FROM raw_ratings
)
