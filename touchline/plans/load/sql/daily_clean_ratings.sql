-- The last delivered rating of each team and date.
-- uses: clean_ratings
SELECT country, rating_date, arg_max(rating, src_seq) AS rating FROM clean_ratings GROUP BY ALL
