SELECT src_file, src_row, gage_type, sn_gage_used_to_cal, graduation, procedure, procedure_number, serial_number,
    manufacturer, model_number, calibrated_by, checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes
FROM judged_rows
WHERE found
