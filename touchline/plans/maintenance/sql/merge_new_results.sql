-- uses: clean_results
WITH delivered AS (
    SELECT * FROM clean_results
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY match_date, home_team, away_team)
), known AS (
    SELECT m.*, h.country_name AS home_team, a.country_name AS away_team
    FROM stored_matches m
    LEFT JOIN stored_countries h ON h.country_id = m.home_team_id
    LEFT JOIN stored_countries a ON a.country_id = m.away_team_id
)
SELECT match_id, match_date, home_team, away_team,
       coalesce(d.home_team_score, k.home_team_score) AS home_team_score,
       coalesce(d.away_team_score, k.away_team_score) AS away_team_score,
       if(d.home_team_score <> k.home_team_score OR d.away_team_score <> k.away_team_score,
          'updated', 'kept') AS action
FROM known k LEFT JOIN delivered d USING (match_date, home_team, away_team)
UNION ALL
SELECT (SELECT coalesce(max(match_id), 0) FROM stored_matches) + row_number() OVER (ORDER BY match_date, src_seq),
       match_date, home_team, away_team, home_team_score, away_team_score, 'inserted'
FROM delivered ANTI JOIN known USING (match_date, home_team, away_team)
