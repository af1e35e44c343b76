-- uses: clean_and_enrich
SELECT row_number() OVER (ORDER BY underdog_upset_pct DESC, underdog_team)::int AS position, *
FROM (
    SELECT if(home_lead < 0, home_team, away_team) AS underdog_team, count(*) AS underdog_matches,
           count(*) FILTER (sign(home_margin) <> sign(home_lead)) AS underdog_upsets,
           round_even(100 * underdog_upsets / underdog_matches * 100, 0) / 100 AS underdog_upset_pct
    FROM (
        SELECT *, home_team_rating::bigint - away_team_rating AS home_lead,
               home_team_score::bigint - away_team_score AS home_margin
        FROM clean_and_enrich
    )
    WHERE tournament = 'FIFA World Cup' AND match_date BETWEEN DATE '2000-01-01' AND DATE '2026-02-28'
      AND abs(home_lead) >= if(home_margin = 0, 250, 150)
    GROUP BY 1
)
WHERE underdog_matches >= 6 AND underdog_upset_pct > 0
QUALIFY position <= 5
