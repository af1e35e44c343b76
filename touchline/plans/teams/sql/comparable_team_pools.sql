-- uses: match_sides
WITH RECURSIVE links AS (
    SELECT DISTINCT team_id, opponent_id FROM match_sides
), reached(origin, team_id) AS (
    SELECT team_id, team_id FROM links GROUP BY team_id HAVING team_id <= min(opponent_id)
    UNION
    SELECT origin, opponent_id FROM reached JOIN links USING (team_id)
)
SELECT team_id, min(origin) AS pool_id, count(*) OVER (PARTITION BY min(origin)) AS pool_size
FROM reached
GROUP BY team_id
