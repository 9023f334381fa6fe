SELECT c.id AS calibration_id, c.gage_id, c.date_calibrated, m.id AS master_id,
    n.id AS failed_calibration_id, n.date_calibrated AS failed_date,
    EXISTS (SELECT 1 FROM calibrations l WHERE l.gage_id = c.gage_id AND l.date_calibrated > c.date_calibrated)
        AS superseded
FROM calibrations c
JOIN gages m ON m.serial_number = nullif(c.sn_gage_used_to_cal, '')
JOIN calibrations n ON n.gage_id = m.id AND n.date_calibrated > c.date_calibrated
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY n.date_calibrated, n.id) = 1 AND lower(n.status) = 'failed'
