SELECT src_file, src_row,
    position
        + (SELECT greatest(max(id), (SELECT max(calibration_id) FROM calibration_measurements), 0) FROM calibrations)
        AS calibration_id,
    coalesce(
        g.id,
        min(position) OVER (PARTITION BY serial_number)
            + (SELECT greatest(max(id), (SELECT max(gage_id) FROM calibrations), 0) FROM gages)
    ) AS gage_id,
    serial_number, final_attributes.*, sn_gage_used_to_cal, date_calibrated, calibrated_by, status, notes,
    checkpoint_a_value, readings[1] AS a1, readings[2] AS a2, readings[3] AS a3,
    checkpoint_b_value, readings[4] AS b1, readings[5] AS b2, readings[6] AS b3,
    checkpoint_c_value, readings[7] AS c1, readings[8] AS c2, readings[9] AS c3
FROM valid_rows LEFT JOIN gages g USING (serial_number)
