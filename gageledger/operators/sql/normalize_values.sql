SELECT src_file, src_row, name, value FROM header_fields
