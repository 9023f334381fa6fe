SELECT src_file, src_row, serial_number, count(*) OVER (PARTITION BY src_file, serial_number) > 1 AS in_batch,
    s.id IS NOT NULL AS in_table
FROM header_records LEFT JOIN gage_snapshot s USING (serial_number)
WHERE serial_number IS NOT NULL
QUALIFY in_batch OR in_table
