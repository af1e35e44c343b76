-- uses: read_cells
SELECT src_seq,
       max(as_date) FILTER (column_name = 'rating_date') AS rating_date,
       max(as_team) FILTER (column_name = 'team') AS country,
       max(as_number) FILTER (column_name = 'rating') AS rating
FROM read_cells
WHERE source = 'ratings'
GROUP BY src_seq
HAVING count(fault) = 0
