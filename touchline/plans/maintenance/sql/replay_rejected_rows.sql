-- uses: read_cells
WITH rejected AS (
    SELECT source, src_seq, count(fault) FILTER (kind <> 'date') AS other_faults,
           max(as_date) FILTER (kind = 'date') AS usual, max(trim(raw_value, ' ')) FILTER (kind = 'date') AS bare
    FROM read_cells
    GROUP BY ALL
    HAVING count(fault) > 0
), parts AS (
    SELECT *, string_split(bare, '/') AS p,
           if(regexp_full_match(bare, '\d\d?/\d\d?/\d\d'), if(p[3] >= '27', '19', '20') || p[3], NULL) AS full_year,
           try_cast(regexp_extract(bare, '^(\d{4}-\d\d?-\d\d?) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', 1) AS date) AS timed
    FROM rejected
)
SELECT source, src_seq,
       coalesce(usual, if(year(timed) BETWEEN 1678 AND 2261, timed, NULL),
                try_cast(full_year || '-' || p[1] || '-' || p[2] AS date),
                try_cast(full_year || '-' || p[2] || '-' || p[1] AS date)) AS row_date,
       if(row_date IS NOT NULL AND other_faults = 0, 'recovered', 'rejected') AS status
FROM parts
