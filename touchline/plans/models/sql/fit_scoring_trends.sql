-- uses: match_metrics
WITH selected AS (
    SELECT *, 'All' AS selection FROM match_metrics WHERE tournament_name IS NOT NULL
    UNION ALL
    SELECT *, tournament_name FROM match_metrics WHERE is_major
), centred AS (
    SELECT selection, metric, year, (year - avg(year) OVER series) / 10 AS x, value - avg(value) OVER series AS y
    FROM selected
    WINDOW series AS (PARTITION BY selection, metric)
), fitted AS (
    SELECT selection, metric, count(*) AS matches, slope,
           sqrt(sum(pow(y - slope * x, 2)) / (matches - 2) / sum(x * x)) AS uncertainty
    FROM centred
    JOIN (SELECT selection, metric, regr_slope(y, x) AS slope FROM centred GROUP BY ALL) USING (selection, metric)
    GROUP BY selection, metric, slope
    HAVING matches >= 3 AND count(DISTINCT year) >= 2
)
SELECT selection, metric, matches, if(abs(slope) <= 1e-9, 0, slope) AS slope_per_decade,
       if(uncertainty <= 1e-9, 0, uncertainty) AS standard_error
FROM fitted
