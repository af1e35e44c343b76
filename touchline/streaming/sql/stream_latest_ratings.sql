-- uses: clean_ratings
SELECT country, rating_date, rating, count(*) OVER (PARTITION BY country) AS observations
FROM clean_ratings
QUALIFY row_number() OVER (PARTITION BY country ORDER BY rating_date DESC, src_seq DESC) = 1
