-- uses: underdog_summary
SELECT selection AS tournament_name,
       row_number() OVER (PARTITION BY selection ORDER BY underdog_upset_pct DESC, underdog_team)::int AS position,
       * EXCLUDE (selection)
FROM underdog_summary
WHERE selection <> 'All' AND underdog_upset_pct > 0
QUALIFY position <= 5
