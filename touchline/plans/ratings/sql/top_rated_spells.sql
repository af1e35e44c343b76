-- uses: daily_ratings
WITH held AS (
    SELECT *, lead(rating_date, 1, DATE 'infinity') OVER (PARTITION BY country_id ORDER BY rating_date) AS replaced
    FROM daily_ratings
), leaders AS (
    SELECT day, country_id, rating
    FROM (SELECT DISTINCT rating_date AS day FROM daily_ratings) JOIN held ON rating_date <= day AND day < replaced
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY rating DESC, country_id) = 1
)
SELECT day AS start_date, lead(day) OVER (ORDER BY day) AS end_date, country_id, rating AS start_rating
FROM (SELECT * FROM leaders QUALIFY country_id IS DISTINCT FROM lag(country_id) OVER (ORDER BY day))
