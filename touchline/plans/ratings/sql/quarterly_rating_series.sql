-- uses: daily_ratings
SELECT grid.country_id, quarter_end, rating, rating_date
FROM (
    SELECT country_id,
           unnest(generate_series(DATE '2000-04-01', DATE '2026-01-01', INTERVAL 3 MONTH))::date - 1 AS quarter_end
    FROM (SELECT DISTINCT country_id FROM daily_ratings)
) grid
ASOF JOIN daily_ratings r ON r.country_id = grid.country_id AND rating_date <= quarter_end
