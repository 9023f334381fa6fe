SELECT min(calibration_id) AS first_calibration_id, serial_number, count(*) AS events,
    sum(list_count([a1, a2, a3, b1, b2, b3, c1, c2, c3]))::BIGINT AS readings,
    to_json(struct_pack(
        serial_number, gage_type, manufacturer, model_number, graduation, procedure, procedure_number,
        sn_gage_used_to_cal,
        checkpoints := {'A': checkpoint_a_value, 'B': checkpoint_b_value, 'C': checkpoint_c_value},
        history := list({
            'date': printf('%02d/%02d/%04d', month(date_calibrated), day(date_calibrated), year(date_calibrated)),
            'by': calibrated_by,
            'status': status,
            'notes': notes,
            'readings': {'A': [a1, a2, a3]::VARCHAR[], 'B': [b1, b2, b3]::VARCHAR[], 'C': [c1, c2, c3]::VARCHAR[]}
        } ORDER BY date_calibrated, calibration_id)
    ))::VARCHAR AS body
FROM summary_rows
GROUP BY gage_id, serial_number, gage_type, manufacturer, model_number, graduation, procedure, procedure_number,
    sn_gage_used_to_cal, checkpoint_a_value, checkpoint_b_value, checkpoint_c_value
