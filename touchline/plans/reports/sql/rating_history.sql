SELECT rating_date, country_name, rating
FROM stored_ratings JOIN stored_countries USING (country_id)
WHERE year(rating_date) BETWEEN 2000 AND 2025
