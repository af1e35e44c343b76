-- uses: underdog_summary
SELECT selection AS tournament_name, underdog_team, underdog_matches, underdog_upsets,
       underdog_upsets / underdog_matches AS upset_share
FROM underdog_summary
WHERE selection <> 'All'
