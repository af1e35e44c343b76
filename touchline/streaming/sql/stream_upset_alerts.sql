-- uses: clean_results
WITH by_name AS (
    SELECT country_name, rating_date, arg_max(rating, rating_id) AS rating
    FROM stored_ratings JOIN stored_countries USING (country_id)
    GROUP BY ALL
), judged AS (
    SELECT m.*, h.rating::bigint - a.rating AS home_lead, home_team_score::bigint - away_team_score AS home_margin
    FROM clean_results m
    ASOF JOIN by_name h ON h.country_name = m.home_team AND h.rating_date < m.match_date
    ASOF JOIN by_name a ON a.country_name = m.away_team AND a.rating_date < m.match_date
    WHERE least(h.rating, a.rating) > 0
)
SELECT src_seq, match_date, if(home_lead < 0, home_team, away_team) AS underdog_team,
       if(home_lead < 0, away_team, home_team) AS favorite_team, abs(home_lead)::int AS rating_gap,
       if(home_margin = 0, 'draw', 'win') AS outcome
FROM judged
WHERE sign(home_margin) * home_lead <= -150 OR (home_margin = 0 AND abs(home_lead) >= 250)
