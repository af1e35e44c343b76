-- uses: clean_results
SELECT * FROM clean_results
