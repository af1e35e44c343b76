-- Three rows per match: its goals, its margin and whether it was a draw.
-- uses: match_facts
SELECT tournament_name, is_major, year, unnest(['goals', 'margin', 'draw']) AS metric,
       unnest([goals, abs(home_margin), (home_margin = 0)::bigint]) AS value
FROM match_facts
