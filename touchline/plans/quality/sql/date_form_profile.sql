-- uses: read_cells
SELECT source, CASE fault WHEN 'missing' THEN 'missing' WHEN 'bad_date' THEN 'unreadable'
                          ELSE date_form END AS date_form,
       count(*) AS row_count,
       count(*) FILTER (date_form = 'M/D/Y' AND as_day_first <> as_date) AS ambiguous_rows,
       min(as_date) AS first_date, max(as_date) AS last_date
FROM read_cells
WHERE kind = 'date'
GROUP BY 1, 2
