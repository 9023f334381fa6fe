SELECT calibration_id, serial_number, date_calibrated, status, max(abs(value)) AS worst_deviation,
    reading(graduation) AS allowed, if(worst_deviation > allowed, 'missed_failure', 'unsupported_failure') AS finding
FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id JOIN gages g ON g.id = gage_id
GROUP BY calibration_id, serial_number, date_calibrated, status, graduation
HAVING allowed > 0 AND (worst_deviation > allowed) <> coalesce(lower(status) = 'failed', false)
