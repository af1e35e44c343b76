-- uses: rating_history
SELECT row_number() OVER (ORDER BY rating DESC, country_name)::int AS position, *
FROM rating_history
WHERE rating > 0 AND rating_date = (SELECT max(rating_date) FROM rating_history)
QUALIFY position <= 10
