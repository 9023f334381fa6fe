-- The calibration summary with both ids.
SELECT c.id AS calibration_id, gage_id, serial_number, gage_type, manufacturer, model_number, graduation,
    procedure, procedure_number, sn_gage_used_to_cal, date_calibrated, calibrated_by, status, notes,
    checkpoint_a_value, a1, a2, a3, checkpoint_b_value, b1, b2, b3, checkpoint_c_value, c1, c2, c3
FROM calibrations c
JOIN gages g ON g.id = c.gage_id
LEFT JOIN pivoted_readings r ON r.calibration_id = c.id
