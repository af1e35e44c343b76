-- uses: clean_ratings
SELECT row_number() OVER (ORDER BY src_seq) AS rating_id, country AS country_name, rating_date, rating
FROM clean_ratings
