SELECT src_file, src_row, position + (SELECT coalesce(max(id), 0) FROM calibrations) AS id FROM judged_rows WHERE found
