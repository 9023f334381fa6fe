-- Each calibration with its master and that master's latest calibration up to the same day.
SELECT c.*, m.id AS master_id, b.id AS basis_id, b.date_calibrated AS basis_date,
    coalesce(lower(b.status) = 'failed', false) AS basis_failed
FROM calibrations c
LEFT JOIN gages m ON m.serial_number = nullif(c.sn_gage_used_to_cal, '')
LEFT JOIN calibrations b ON b.gage_id = m.id AND b.date_calibrated <= c.date_calibrated
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY b.date_calibrated DESC, b.id DESC) = 1
