-- uses: rating_history
SELECT * FROM rating_history WHERE country_name IN ('England', 'Brazil', 'Argentina')
