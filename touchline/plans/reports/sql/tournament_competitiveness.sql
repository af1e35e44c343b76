-- uses: named_match_facts
SELECT tournament_name, count(*) AS matches, median(abs(home_lead)::double) AS median_elo_gap
FROM named_match_facts
WHERE is_rated AND is_major
GROUP BY ALL
