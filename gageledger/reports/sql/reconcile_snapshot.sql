SELECT serial_number,
    CASE WHEN g.id IS NULL THEN 'only_snapshot' WHEN s.id IS NULL THEN 'only_store' ELSE 'differs' END AS finding,
    if(finding = 'differs', concat_ws(',',
        if(s.gage_type IS DISTINCT FROM g.gage_type, 'gage_type', NULL),
        if(s.manufacturer IS DISTINCT FROM g.manufacturer, 'manufacturer', NULL),
        if(s.model_number IS DISTINCT FROM g.model_number, 'model_number', NULL),
        if(s.graduation IS DISTINCT FROM g.graduation, 'graduation', NULL),
        if(s.procedure_name IS DISTINCT FROM g.procedure, 'procedure_name', NULL),
        if(s.procedure_number IS DISTINCT FROM g.procedure_number, 'procedure_number', NULL),
        if(s.sn_gage_used_to_cal IS DISTINCT FROM c.sn_gage_used_to_cal, 'sn_gage_used_to_cal', NULL),
        if(s.date_calibrated IS DISTINCT FROM c.date_calibrated, 'date_calibrated', NULL),
        if(s.calibrated_by IS DISTINCT FROM c.calibrated_by, 'calibrated_by', NULL),
        if(s.checkpoint_a_value IS DISTINCT FROM c.checkpoint_a_value, 'checkpoint_a_value', NULL),
        if(s.checkpoint_b_value IS DISTINCT FROM c.checkpoint_b_value, 'checkpoint_b_value', NULL),
        if(s.checkpoint_c_value IS DISTINCT FROM c.checkpoint_c_value, 'checkpoint_c_value', NULL),
        if(s.status IS DISTINCT FROM c.status, 'status', NULL),
        if(s.notes IS DISTINCT FROM c.notes, 'notes', NULL)
    ), NULL) AS differing_columns,
    s.date_calibrated AS snapshot_date, c.date_calibrated AS store_date
FROM gage_snapshot s FULL JOIN gages g USING (serial_number) LEFT JOIN latest_calibrations c ON c.gage_id = g.id
WHERE differing_columns IS DISTINCT FROM ''
