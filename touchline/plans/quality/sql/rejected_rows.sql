-- uses: read_cells
SELECT source, src_seq, fault AS reason, column_name, raw_value
FROM read_cells
WHERE fault IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source, src_seq
    ORDER BY list_position(['missing', 'bad_date', 'bad_number', 'name_too_long'], fault), ordinal)
