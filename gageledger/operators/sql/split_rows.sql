SELECT src_file, src_row, errors = '' AS accepted, reason FROM judged_rows WHERE found
