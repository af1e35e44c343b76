-- The checked raw values, read as dates, numbers and team names, with the fault of each if any.
-- uses: raw_cells
WITH parts AS (
    SELECT *, trim(raw_value, ' ') AS bare, regexp_split_to_array(trim(raw_value, ' '), '[-/]') AS p
    FROM raw_cells
    WHERE kind IS NOT NULL
), attempts AS (
    SELECT *, [
        if(regexp_full_match(bare, '\d{4}-\d\d?-\d\d?'), try_cast(bare AS date), NULL),
        if(regexp_full_match(bare, '\d\d?/\d\d?/\d{4}'), try_cast(concat_ws('-', p[3], p[1], p[2]) AS date), NULL),
        if(regexp_full_match(bare, '\d\d?/\d\d?/\d{4}'), try_cast(concat_ws('-', p[3], p[2], p[1]) AS date), NULL),
        if(regexp_full_match(bare, '\d{4}/\d\d?/\d\d?'), try_cast(concat_ws('-', p[1], p[2], p[3]) AS date), NULL)
    ] AS dates
    FROM parts
), readings AS (
    SELECT *, list_position([year(d) BETWEEN 1678 AND 2261 FOR d IN dates], true) AS form_number,
           if(regexp_full_match(bare, '[+-]?\d+(\.\d+)?'),
              try_cast(split_part(bare, '.', 1) AS int), NULL) AS as_number,
           replace(raw_value, chr(160), ' ') AS spaced
    FROM attempts
)
SELECT source, src_seq, ordinal, column_name, kind, raw_value, as_number,
       dates[form_number] AS as_date, dates[3] AS as_day_first,
       ['Y-M-D', 'M/D/Y', 'D/M/Y', 'Y/M/D'][form_number] AS date_form,
       CASE spaced
           WHEN 'West Germany' THEN 'Germany'
           WHEN 'East Germany' THEN 'German DR'
           WHEN 'Ireland' THEN 'Republic of Ireland'
           WHEN 'Czechia' THEN 'Czech Republic'
           WHEN 'Democratic Republic of Congo' THEN 'DR Congo'
           ELSE spaced
       END AS as_team,
       CASE
           WHEN is_missing THEN 'missing'
           WHEN kind = 'date' AND form_number IS NULL THEN 'bad_date'
           WHEN kind = 'number' AND as_number IS NULL THEN 'bad_number'
           WHEN kind IN ('team', 'name') AND length(raw_value) > 100 THEN 'name_too_long'
       END AS fault
FROM readings
