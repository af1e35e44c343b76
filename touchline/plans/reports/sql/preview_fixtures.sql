-- uses: read_cells, clean_results, daily_clean_ratings, pre_match_ratings
WITH pending AS (
    SELECT src_seq,
           max(as_date) FILTER (column_name = 'result_date') AS match_date,
           max(as_team) FILTER (column_name = 'home_team') AS home_team,
           max(as_team) FILTER (column_name = 'away_team') AS away_team,
           max(raw_value) FILTER (column_name = 'tournament') AS tournament
    FROM read_cells
    WHERE source = 'results'
    GROUP BY src_seq
    HAVING bool_and(fault IS NOT DISTINCT FROM if(kind = 'number', 'missing', NULL))
), fixtures AS (
    SELECT match_date, home_team, away_team, arg_max(tournament, src_seq) AS tournament
    FROM pending ANTI JOIN clean_results USING (match_date, home_team, away_team)
    GROUP BY ALL
), rated AS (
    SELECT f.*, h.rating AS home_rating, a.rating AS away_rating
    FROM fixtures f
    ASOF LEFT JOIN daily_clean_ratings h ON h.country = f.home_team AND h.rating_date < f.match_date
    ASOF LEFT JOIN daily_clean_ratings a ON a.country = f.away_team AND a.rating_date < f.match_date
), played AS (
    SELECT r.match_date AS played_on, floor((home_rating::bigint - away_rating) / 50) AS band,
           sign(home_team_score::bigint - away_team_score) AS outcome
    FROM clean_results r JOIN pre_match_ratings USING (src_seq)
    WHERE r.match_date >= DATE '2000-01-01'
)
SELECT rated.*, count(outcome) AS precedents, avg((outcome = 1)::int) AS home_win_share,
       avg((outcome = 0)::int) AS draw_share, avg((outcome = -1)::int) AS away_win_share
FROM rated LEFT JOIN played ON band = floor((home_rating::bigint - away_rating) / 50) AND played_on < match_date
GROUP BY ALL
