-- uses: match_sides
SELECT match_id, team_id, match_date,
       (count(*) OVER earlier)::int AS prior_matches,
       (count(*) FILTER (scored > conceded) OVER earlier)::int AS prior_wins,
       (count(*) FILTER (scored = conceded) OVER earlier)::int AS prior_draws,
       coalesce(sum(scored) OVER earlier, 0)::bigint AS prior_goals_for,
       coalesce(sum(conceded) OVER earlier, 0)::bigint AS prior_goals_against
FROM match_sides
WHERE team_id <> opponent_id
WINDOW earlier AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
