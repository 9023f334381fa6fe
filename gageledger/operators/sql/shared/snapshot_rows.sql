-- The sheet rows that the flat table accepts, and which of them wins its serial.
SELECT src_file, src_row, serial_number, gage_type, manufacturer, model_number, graduation,
    procedure AS procedure_name, procedure_number, sn_gage_used_to_cal, snapshot_date AS date_calibrated,
    calibrated_by, checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes,
    position = max(position) OVER (PARTITION BY serial_number) AS wins
FROM judged_rows
WHERE found AND NOT too_long
