SELECT src_file, src_row, r.serial_number, serial_kind
FROM sheet_rows r JOIN judged_rows USING (src_file, src_row)
WHERE found
