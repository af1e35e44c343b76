SELECT country_id, country_name, rating, rating_date, rank() OVER (ORDER BY rating DESC) AS world_rank, peak_rating
FROM (
    SELECT *, max(rating) OVER (PARTITION BY country_id) AS peak_rating
    FROM stored_ratings JOIN stored_countries USING (country_id)
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY rating_date DESC, rating_id DESC) = 1
)
WHERE rating > 0
