-- uses: clean_results, clean_ratings
SELECT team, min(source) AS only_in, count(*) AS mentions, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT unnest([home_team, away_team]) AS team, 'results' AS source, match_date AS day FROM clean_results
    UNION ALL
    SELECT country, 'ratings', rating_date FROM clean_ratings
)
GROUP BY team
HAVING count(DISTINCT source) = 1
