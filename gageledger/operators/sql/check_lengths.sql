SELECT src_file, src_row, serial_number, array_to_string(long_columns, ',') AS errors
FROM judged_rows
WHERE found AND too_long
