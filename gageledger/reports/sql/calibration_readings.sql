SELECT c.id AS calibration_id, gage_id, date_calibrated, m.id AS measurement_id, checkpoint, reading_number, value
FROM calibrations c LEFT JOIN calibration_measurements m ON m.calibration_id = c.id
