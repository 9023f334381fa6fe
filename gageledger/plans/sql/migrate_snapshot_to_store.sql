SELECT serial_number, g.id IS NULL AS gage_added,
    s.date_calibrated IS NOT NULL AND count(*) FILTER (c.date_calibrated = s.date_calibrated) = 0 AS calibration_added,
    count(c.id) + calibration_added::INT AS calibrations,
    greatest(max(c.date_calibrated), s.date_calibrated) AS last_date
FROM gage_snapshot s LEFT JOIN gages g USING (serial_number) LEFT JOIN calibrations c ON c.gage_id = g.id
GROUP BY serial_number, g.id, s.date_calibrated
