-- uses: named_match_facts
SELECT concat(low, '-', low + 49) AS elo_gap_bin, count(*) AS matches,
       count(*) FILTER (sign(home_margin) = sign(home_lead)) AS fav_wins,
       round_even(100 * fav_wins / matches * 100, 0) / 100 AS fav_win_pct
FROM named_match_facts JOIN range(1, 500, 50) AS bins(low) ON abs(home_lead) BETWEEN low AND low + 49
WHERE year BETWEEN 2000 AND 2025 AND home_margin <> 0
GROUP BY low
