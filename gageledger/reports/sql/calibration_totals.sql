SELECT c.id AS calibration_id, serial_number, c.* EXCLUDE (id, gage_id, created_at),
    (SELECT count(*) FROM calibration_measurements m WHERE m.calibration_id = c.id) AS measurements
FROM calibrations c JOIN gages g ON g.id = c.gage_id
