-- uses: yearly_scoring
SELECT selection, year, 'Average Goals' AS metric, avg_goals AS value FROM yearly_scoring
UNION ALL
SELECT selection, year, 'Average Goal Differential', avg_goal_diff FROM yearly_scoring
