-- uses: match_sides
SELECT country_id, country_name, count(team_id) AS played, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
       coalesce(sum(scored), 0)::bigint AS goals_for, coalesce(sum(conceded), 0)::bigint AS goals_against,
       avg(opponent_rating) FILTER (opponent_rating > 0) AS avg_opponent_rating
FROM stored_countries LEFT JOIN match_sides ON team_id = country_id AND team_id <> opponent_id
GROUP BY ALL
