SELECT src_file, src_row, serial_number, date_calibrated, reason
FROM judged_rows r
WHERE found AND reason IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM valid_rows v
    WHERE v.serial_number = r.serial_number AND v.position > r.position
        AND (r.date_calibrated IS NULL OR v.date_calibrated = r.date_calibrated)
)
