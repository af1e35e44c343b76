-- uses: clean_ratings
WITH delivered AS (
    SELECT *, country AS country_name FROM clean_ratings
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY country, rating_date)
), known AS (
    SELECT * FROM stored_ratings LEFT JOIN stored_countries USING (country_id)
)
SELECT rating_id, country_name, rating_date, coalesce(d.rating, k.rating) AS rating,
       if(d.rating <> k.rating, 'updated', 'kept') AS action
FROM known k LEFT JOIN delivered d USING (country_name, rating_date)
UNION ALL
SELECT (SELECT coalesce(max(rating_id), 0) FROM stored_ratings) + row_number() OVER (ORDER BY src_seq),
       country_name, rating_date, rating, 'inserted'
FROM delivered ANTI JOIN known USING (country_name, rating_date)
