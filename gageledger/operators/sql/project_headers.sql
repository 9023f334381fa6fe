SELECT src_file, src_row, name, kind, text FROM header_fields
