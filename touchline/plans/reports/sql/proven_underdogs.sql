-- uses: underdog_summary
SELECT selection,
       row_number() OVER (PARTITION BY selection ORDER BY centre - radius DESC, underdog_team)::int AS position,
       underdog_team, underdog_matches, underdog_upsets, centre - radius AS share_low, centre + radius AS share_high
FROM (
    SELECT *, 1.96::double AS z, underdog_matches AS n, underdog_upsets / n AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS radius
    FROM underdog_summary
    WHERE underdog_upsets > 0
)
QUALIFY position <= 5
