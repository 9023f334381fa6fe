SELECT src_file, src_row, serial_number, min(id) AS gage_id
FROM valid_rows JOIN upserted_gages USING (serial_number)
GROUP BY ALL
