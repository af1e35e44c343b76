-- uses: match_sides
SELECT match_id, match_date, 'self_match' AS problem, home_team_id AS team_id
FROM stored_matches
WHERE home_team_id = away_team_id
UNION ALL
SELECT match_id, match_date, 'negative_score', NULL
FROM stored_matches
WHERE least(home_team_score, away_team_score) < 0
UNION ALL
SELECT match_id, match_date, 'wrong_winner', NULL
FROM stored_matches
WHERE winner_id IS DISTINCT FROM CASE WHEN home_team_score > away_team_score THEN home_team_id
                                      WHEN home_team_score < away_team_score THEN away_team_id END
UNION ALL
SELECT match_id, match_date, 'double_booked', team_id
FROM match_sides
WHERE team_id <> opponent_id
QUALIFY count(DISTINCT opponent_id) OVER (PARTITION BY team_id, match_date) > 1
