-- uses: daily_ratings
SELECT country_id, rating_date AS valid_from, lead(rating_date) OVER team AS valid_to, rating,
       rating::bigint - lag(rating) OVER team AS rating_change
FROM (
    SELECT * FROM daily_ratings
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY country_id ORDER BY rating_date)
)
WINDOW team AS (PARTITION BY country_id ORDER BY rating_date)
