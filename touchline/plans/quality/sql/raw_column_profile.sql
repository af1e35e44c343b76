-- uses: raw_cells
WITH all_columns AS (
    SELECT 'results' AS source,
           unnest(['result_date', 'home_team', 'away_team', 'home_score', 'away_score',
                   'tournament', 'city', 'country', 'neutral']) AS column_name
    UNION ALL
    SELECT 'ratings', unnest(['rating_date', 'team', 'rating', 'rating_change'])
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source, column_name, raw_value) AS copies FROM raw_cells
)
SELECT source, column_name, count(src_seq) AS row_count, count(*) FILTER (is_missing) AS missing,
       count(DISTINCT raw_value) FILTER (NOT is_missing) AS distinct_values,
       count(*) FILTER (contains(raw_value, chr(160))) AS nbsp_rows,
       (max(length(raw_value)) FILTER (NOT is_missing))::int AS max_length,
       first(raw_value ORDER BY copies DESC, raw_value) FILTER (NOT is_missing) AS top_value,
       coalesce(max(copies) FILTER (NOT is_missing), 0) AS top_rows
FROM all_columns LEFT JOIN counted USING (source, column_name)
GROUP BY ALL
