WITH records AS (
    SELECT file_name, line_no,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM result_lines
    WHERE line_no > 1 AND line_text <> ''
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){1,9}')
      AND file_name IN (
          SELECT file_name FROM result_lines
          WHERE line_no = 1
            AND line_text = 'date,home_team,away_team,home_score,away_score,tournament,city,country,neutral')
), present AS (
    SELECT file_name, line_no,
           [if(f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, f)
            FOR f IN fields] AS v
    FROM records
)
SELECT file_name, line_no, v[1] AS result_date, v[2] AS home_team, v[3] AS away_team, v[4] AS home_score,
       v[5] AS away_score, v[6] AS tournament, v[7] AS city, v[8] AS country, v[9] AS neutral
FROM present
