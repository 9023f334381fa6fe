SELECT name AS header,
    name IN (
        'serial_number', 'gage_type', 'manufacturer', 'model_number', 'graduation', 'procedure_name',
        'procedure_number', 'sn_gage_used_to_cal', 'date_calibrated', 'calibrated_by',
        'checkpoint_a_value', 'checkpoint_b_value', 'checkpoint_c_value', 'status', 'notes'
    ) AS known,
    count(*) AS files, count(*) FILTER (uses > 1) AS files_repeating,
    min(src_file) AS first_file, max(src_file) AS last_file,
    (SELECT count(value) FROM header_fields f WHERE f.name = n.name) AS filled_cells
FROM header_names n
GROUP BY name
