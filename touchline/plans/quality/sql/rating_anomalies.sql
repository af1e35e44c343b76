-- uses: daily_ratings
SELECT DISTINCT country_id, rating_date, 'conflict' AS problem, d.rating
FROM daily_ratings d JOIN stored_ratings s USING (country_id, rating_date)
WHERE s.rating <> d.rating
UNION ALL
SELECT country_id, rating_date, 'not_positive', rating FROM daily_ratings WHERE rating <= 0
UNION ALL
SELECT country_id, rating_date, 'spike', rating
FROM (
    SELECT *, rating - lag(rating) OVER team AS over_previous, rating - lead(rating) OVER team AS over_next
    FROM daily_ratings
    WHERE rating > 0
    WINDOW team AS (PARTITION BY country_id ORDER BY rating_date)
)
WHERE (over_previous >= 150 AND over_next >= 150) OR (over_previous <= -150 AND over_next <= -150)
