-- uses: match_sides
SELECT team_id, count(*) AS matches, count(*) FILTER (scored > conceded) AS wins,
       min(match_date) AS first_date, max(match_date) AS last_date, defeats_so_far = defeats AS ongoing
FROM (
    SELECT *, count(*) FILTER (scored < conceded) OVER (PARTITION BY team_id) AS defeats,
           count(*) FILTER (scored < conceded)
               OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS defeats_so_far
    FROM match_sides
    WHERE team_id <> opponent_id
)
WHERE scored >= conceded
GROUP BY team_id, defeats, defeats_so_far
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY matches DESC, defeats_so_far) = 1
