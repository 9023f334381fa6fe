SELECT src_file, src_row, serial_number, raw_date FROM judged_rows WHERE found AND bad_date
