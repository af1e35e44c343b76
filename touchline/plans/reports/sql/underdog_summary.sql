-- uses: named_match_facts
SELECT selection, if(home_lead < 0, home_team, away_team) AS underdog_team, count(*) AS underdog_matches,
       count(*) FILTER (sign(home_margin) <> sign(home_lead)) AS underdog_upsets,
       round_even(100 * underdog_upsets / underdog_matches * 100, 0) / 100 AS underdog_upset_pct
FROM (SELECT *, unnest([tournament_name, 'All']) AS selection FROM named_match_facts)
WHERE is_rated AND is_major AND abs(home_lead) >= if(home_margin = 0, 250, 150)
GROUP BY 1, 2
HAVING underdog_matches >= 6
