-- Each record as the flat table's data columns.
WITH records AS (
    SELECT src_file, src_row, map_from_entries(list((name, value))) AS v,
        bool_or(name = 'date_calibrated' AND kind = 'datetime') AS is_datetime
    FROM header_fields
    GROUP BY ALL
)
SELECT src_file, src_row, v['serial_number'] AS serial_number, v['gage_type'] AS gage_type,
    v['manufacturer'] AS manufacturer, v['model_number'] AS model_number, v['graduation'] AS graduation,
    v['procedure_name'] AS procedure_name, v['procedure_number'] AS procedure_number,
    v['sn_gage_used_to_cal'] AS sn_gage_used_to_cal, v['date_calibrated'] AS raw_date,
    CASE
        WHEN regexp_matches(raw_date, '^0000|[/-]0000$') THEN NULL
        WHEN is_datetime THEN try_strptime(regexp_extract(raw_date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')
        WHEN raw_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(raw_date, '%m/%d/%Y')
        WHEN raw_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(raw_date, '%Y-%m-%d')
        WHEN raw_date SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(raw_date, '%m-%d-%Y')
    END::DATE AS date_calibrated,
    v['calibrated_by'] AS calibrated_by, v['checkpoint_a_value'] AS checkpoint_a_value,
    v['checkpoint_b_value'] AS checkpoint_b_value, v['checkpoint_c_value'] AS checkpoint_c_value,
    if(map_contains(v, 'status'), v['status'], 'READY') AS status, v['notes'] AS notes
FROM records
