-- uses: yearly_scoring
SELECT year, avg_goals FROM yearly_scoring WHERE selection = 'All'
