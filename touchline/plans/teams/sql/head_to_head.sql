-- uses: match_sides
SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS matches,
       count(*) FILTER (scored > conceded) AS a_wins, count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS b_wins,
       sum(scored)::bigint AS a_goals, sum(conceded)::bigint AS b_goals,
       min(match_date) AS first_date, max(match_date) AS last_date,
       last(CASE WHEN scored > conceded THEN team_id WHEN scored < conceded THEN opponent_id END
            ORDER BY match_date, match_id) AS last_winner_id
FROM match_sides
WHERE team_id < opponent_id
GROUP BY ALL
