-- Every sheet row, cleaned, with its faults.
WITH cleaned AS (
    SELECT
        src_file, src_row, received_at, date_kind,
        coalesce(CASE
            WHEN serial_kind IN ('int', 'float') AND try_cast(serial_number AS DOUBLE) = 0 THEN false
            WHEN serial_kind = 'bool' AND serial_number = 'False' THEN false
            ELSE serial_number <> ''
        END, false) AS found,
        trimmed(serial_number) AS serial_number,
        trimmed(gage_type) AS gage_type,
        trimmed(manufacturer) AS manufacturer,
        trimmed(model_number) AS model_number,
        trimmed(graduation) AS graduation,
        trimmed(procedure) AS procedure,
        trimmed(procedure_number) AS procedure_number,
        trimmed(sn_gage_used_to_cal) AS sn_gage_used_to_cal,
        trimmed(date_calibrated) AS raw_date,
        trimmed(calibrated_by) AS calibrated_by,
        trimmed(checkpoint_a_value) AS checkpoint_a_value,
        trimmed(checkpoint_b_value) AS checkpoint_b_value,
        trimmed(checkpoint_c_value) AS checkpoint_c_value,
        coalesce(nullif(trimmed(status), ''), 'READY') AS status,
        trimmed(notes) AS notes,
        [a1, a2, a3, b1, b2, b3, c1, c2, c3] AS texts,
        [reading(cell) FOR cell IN [a1, a2, a3, b1, b2, b3, c1, c2, c3]] AS readings
    FROM sheet_rows
), dated AS (
    SELECT *,
        [texts[i] IS NOT NULL AND readings[i] IS NULL FOR i IN range(1, 10)] AS invalid,
        CASE
            WHEN regexp_matches(raw_date, '^0000|[/-]0000$') THEN NULL
            WHEN date_kind = 'datetime' THEN try_strptime(regexp_extract(raw_date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')
            WHEN raw_date SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(raw_date, '%m/%d/%Y')
            WHEN raw_date SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(raw_date, '%Y-%m-%d')
            WHEN raw_date SIMILAR TO '\d\d?-\d\d?-\d{4}' THEN try_strptime(raw_date, '%m-%d-%Y')
        END::DATE AS date_calibrated
    FROM cleaned
), checked AS (
    SELECT *, concat_ws(',',
        if(length(gage_type) > 100, 'gage_type', NULL),
        if(length(sn_gage_used_to_cal) > 50, 'sn_gage_used_to_cal', NULL),
        if(length(graduation) > 20, 'graduation', NULL),
        if(length(procedure) > 50, 'procedure', NULL),
        if(length(procedure_number) > 50, 'procedure_number', NULL),
        if(date_calibrated IS NULL, 'date_calibrated', NULL),
        if(length(serial_number) > 50, 'serial_number', NULL),
        if(length(manufacturer) > 100, 'manufacturer', NULL),
        if(length(model_number) > 100, 'model_number', NULL),
        if(length(calibrated_by) > 50, 'calibrated_by', NULL),
        if(length(checkpoint_a_value) > 20, 'checkpoint_a_value', NULL),
        if(invalid[1], 'a1', NULL), if(invalid[2], 'a2', NULL), if(invalid[3], 'a3', NULL),
        if(length(checkpoint_b_value) > 20, 'checkpoint_b_value', NULL),
        if(invalid[4], 'b1', NULL), if(invalid[5], 'b2', NULL), if(invalid[6], 'b3', NULL),
        if(length(checkpoint_c_value) > 20, 'checkpoint_c_value', NULL),
        if(invalid[7], 'c1', NULL), if(invalid[8], 'c2', NULL), if(invalid[9], 'c3', NULL),
        if(length(status) > 20, 'status', NULL)
    ) AS errors
    FROM dated
)
SELECT *,
    [name FOR name IN split(errors, ',') IF name NOT SIMILAR TO '|[abc][123]|date_calibrated'] AS long_columns,
    len(long_columns) > 0 AS too_long,
    date_calibrated IS NULL AS bad_date,
    list_contains(invalid, true) AS bad_reading,
    CASE WHEN too_long THEN 'too_long' WHEN bad_date THEN 'bad_date' WHEN bad_reading THEN 'bad_reading' END AS reason,
    if(raw_date SIMILAR TO '\d\d?/\d\d?/\d\d', try_strptime(raw_date, '%m/%d/%y')::DATE, date_calibrated)
        AS snapshot_date,
    64 * (dense_rank() OVER (PARTITION BY found ORDER BY src_file, src_row // 64) - 1) + src_row % 64 + 1 AS position
FROM checked
