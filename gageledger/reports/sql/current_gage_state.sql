SELECT g.id AS gage_id, serial_number, gage_type,
    (SELECT count(*) FROM calibrations h WHERE h.gage_id = g.id) AS calibrations,
    (SELECT min(h.date_calibrated) FROM calibrations h WHERE h.gage_id = g.id) AS first_date,
    c.id AS calibration_id, date_calibrated, status, calibrated_by, sn_gage_used_to_cal
FROM gages g LEFT JOIN latest_calibrations c ON c.gage_id = g.id
