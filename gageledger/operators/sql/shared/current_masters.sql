-- Each gage with the master of its latest calibration.
SELECT g.id AS gage_id, c.id AS calibration_id, nullif(c.sn_gage_used_to_cal, '') AS master_serial, m.id AS master_id
FROM gages g
LEFT JOIN latest_calibrations c ON c.gage_id = g.id
LEFT JOIN gages m ON m.serial_number = nullif(c.sn_gage_used_to_cal, '')
