SELECT serial_number, src_file, src_row, r.date_calibrated AS winning_date,
    greatest(max(r.date_calibrated) OVER (PARTITION BY serial_number), s.date_calibrated) AS newest_date,
    (newest_date - winning_date)::INT AS days_lost
FROM snapshot_rows r LEFT JOIN gage_snapshot s USING (serial_number)
QUALIFY wins AND newest_date IS NOT NULL AND (winning_date IS NULL OR winning_date < newest_date)
