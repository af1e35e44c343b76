-- uses: named_match_facts
SELECT tournament_name, round_even(sum(goals) / count(*) * 100, 0) / 100 AS avg_goals
FROM named_match_facts
WHERE is_major
GROUP BY ALL
