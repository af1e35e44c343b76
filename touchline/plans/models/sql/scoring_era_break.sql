-- uses: match_metrics
SELECT * EXCLUDE (deviation)
FROM (
    SELECT metric, break_year,
           count(*) FILTER (year < break_year) AS matches_before,
           count(*) FILTER (year >= break_year) AS matches_after,
           avg(value) FILTER (year < break_year) AS mean_before,
           avg(value) FILTER (year >= break_year) AS mean_after,
           matches_before * var_pop(value) FILTER (year < break_year)
               + matches_after * var_pop(value) FILTER (year >= break_year) AS deviation
    FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM match_facts)) AS break_year FROM match_metrics)
    GROUP BY metric, break_year
    HAVING matches_before > 0
)
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY deviation, break_year) = 1
