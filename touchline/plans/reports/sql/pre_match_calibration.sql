-- uses: match_facts, daily_ratings
SELECT concat(low, '-', low + 49) AS elo_gap_bin, count(*) AS matches,
       count(*) FILTER (result = 1) AS fav_wins, count(*) FILTER (result = 0) AS draws,
       count(*) FILTER (result = -1) AS fav_losses, fav_wins / matches AS fav_win_share
FROM (
    SELECT abs(h.rating::bigint - a.rating) AS gap, sign(h.rating::bigint - a.rating) * sign(home_margin) AS result
    FROM match_facts m
    ASOF JOIN daily_ratings h ON h.country_id = m.home_team_id AND h.rating_date < m.match_date
    ASOF JOIN daily_ratings a ON a.country_id = m.away_team_id AND a.rating_date < m.match_date
    WHERE year BETWEEN 2000 AND 2025
) JOIN range(1, 500, 50) AS bins(low) ON gap BETWEEN low AND low + 49
GROUP BY low
