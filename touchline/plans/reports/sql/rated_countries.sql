-- uses: rating_history
SELECT DISTINCT country_name FROM rating_history
