-- uses: read_cells
SELECT *, CASE WHEN home_team_score > away_team_score THEN home_team
               WHEN home_team_score < away_team_score THEN away_team ELSE 'draw' END AS match_winner
FROM (
    SELECT src_seq,
           max(as_date) FILTER (column_name = 'result_date') AS match_date,
           max(as_team) FILTER (column_name = 'home_team') AS home_team,
           max(as_team) FILTER (column_name = 'away_team') AS away_team,
           max(as_number) FILTER (column_name = 'home_score') AS home_team_score,
           max(as_number) FILTER (column_name = 'away_score') AS away_team_score,
           max(raw_value) FILTER (column_name = 'tournament') AS tournament,
           max(as_team) FILTER (column_name = 'country') AS match_location
    FROM read_cells
    WHERE source = 'results'
    GROUP BY src_seq
    HAVING count(fault) = 0
)
