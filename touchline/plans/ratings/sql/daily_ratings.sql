-- The last loaded rating of each team and date.
SELECT country_id, rating_date, arg_max(rating, rating_id) AS rating
FROM stored_ratings
WHERE country_id IS NOT NULL
GROUP BY ALL
