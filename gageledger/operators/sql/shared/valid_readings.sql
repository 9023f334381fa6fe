-- The measurements of the accepted sheet rows.
SELECT src_file, src_row, gage_type, 'ABC'[(i + 2) // 3] AS checkpoint, ((i - 1) % 3 + 1)::INT AS reading_number,
    readings[i] AS value
FROM (SELECT *, unnest(range(1, 10)) AS i FROM valid_rows)
WHERE value IS NOT NULL
