-- uses: match_facts
SELECT tournament_name, loss_gap::int AS loss_gap, draw_gap::int AS draw_gap, count(*) AS matches,
       count(*) FILTER (sign(home_margin) <> sign(home_lead)) AS upsets, upsets / matches AS upset_share
FROM match_facts
JOIN (SELECT loss_gap, unnest(range(loss_gap, 501, 50)) AS draw_gap FROM range(50, 501, 50) AS gaps(loss_gap))
  ON abs(home_lead) >= if(home_margin = 0, draw_gap, loss_gap)
WHERE is_rated AND is_major
GROUP BY 1, 2, 3
