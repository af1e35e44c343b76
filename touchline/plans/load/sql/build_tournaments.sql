-- uses: clean_results
SELECT row_number() OVER (ORDER BY tournament) AS tournament_id, tournament AS tournament_name
FROM clean_results
GROUP BY tournament
