-- uses: clean_results
WITH before_load AS (
    SELECT match_date, home.country_name AS home_team, away.country_name AS away_team,
           arg_max([home_team_score, away_team_score], match_id) AS old_score
    FROM stored_matches
    LEFT JOIN stored_countries home ON home.country_id = home_team_id
    LEFT JOIN stored_countries away ON away.country_id = away_team_id
    GROUP BY ALL
), after_load AS (
    SELECT match_date, home_team, away_team, arg_max([home_team_score, away_team_score], src_seq) AS new_score
    FROM clean_results
    GROUP BY ALL
)
SELECT year(match_date)::int AS year, count(*) - count(old_score) AS added, count(*) - count(new_score) AS dropped,
       count(*) FILTER (old_score <> new_score) AS rescored, count(*) FILTER (old_score = new_score) AS unchanged
FROM before_load FULL JOIN after_load USING (match_date, home_team, away_team)
GROUP BY ALL
