SELECT * FROM calibrations
UNION ALL
SELECT
    position
        + (SELECT greatest(max(id), (SELECT max(calibration_id) FROM calibration_measurements), 0) FROM calibrations),
    coalesce(
        g.id,
        min(position) OVER (PARTITION BY serial_number)
            + (SELECT greatest(max(id), (SELECT max(gage_id) FROM calibrations), 0) FROM gages)
    ),
    sn_gage_used_to_cal, date_calibrated, calibrated_by, checkpoint_a_value, checkpoint_b_value, checkpoint_c_value,
    status, notes, TIMESTAMP '2027-01-01'
FROM valid_rows LEFT JOIN gages g USING (serial_number)
