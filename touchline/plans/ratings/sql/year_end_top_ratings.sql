-- uses: daily_ratings
SELECT year, row_number() OVER (PARTITION BY year ORDER BY rating DESC, country_name, country_id)::int AS position,
       country_id, country_name, rating
FROM (
    SELECT year(rating_date)::int AS year, country_id, arg_max(rating, rating_date) AS rating
    FROM daily_ratings
    GROUP BY ALL
) JOIN stored_countries USING (country_id)
WHERE rating > 0
QUALIFY position <= 10
