-- The rows of compact_store, without its numbers of files.
SELECT table_name, id, serial_number, gage_type, manufacturer, model_number, graduation, procedure, procedure_number,
    gage_id, sn_gage_used_to_cal, date_calibrated, calibrated_by,
    checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes, created_at,
    calibration_id, checkpoint, reading_number, value
FROM (
    SELECT 'gages' AS table_name, * FROM gages
    UNION ALL BY NAME SELECT 'calibrations' AS table_name, * FROM calibrations
    UNION ALL BY NAME SELECT 'calibration_measurements' AS table_name, * FROM calibration_measurements
)
