-- uses: match_sides, daily_ratings
SELECT year, count(*) AS sides, count(*) - count(age) AS unrated, count(*) FILTER (age = 0) AS same_day,
       count(*) FILTER (age > 365) AS stale, median(age::double) AS median_age_days
FROM (
    SELECT year(match_date)::int AS year, match_date - rating_date AS age
    FROM match_sides ASOF LEFT JOIN daily_ratings ON country_id = team_id AND rating_date <= match_date
)
GROUP BY year
