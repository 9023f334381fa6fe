SELECT src_file, src_row, raw_date, date_calibrated, snapshot_date FROM judged_rows WHERE found
