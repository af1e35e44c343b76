-- uses: yearly_scoring
SELECT selection, year, matches, draws, draw_pct FROM yearly_scoring WHERE year > 1903 AND matches >= 10
