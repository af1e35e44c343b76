-- uses: yearly_scoring
SELECT year, avg_goal_diff FROM yearly_scoring WHERE selection = 'All'
