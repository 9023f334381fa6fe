SELECT src_file, src_row, serial_number, status, TIMESTAMP '2027-01-01' AS updated_at FROM header_records
