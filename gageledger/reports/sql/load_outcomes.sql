SELECT src_file, src_row, serial_number, raw_date, errors = '' AS accepted, errors FROM judged_rows WHERE found
