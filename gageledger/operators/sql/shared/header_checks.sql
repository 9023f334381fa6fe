-- The faults of each headed file.
WITH flagged AS (
    SELECT *,
        count(serial_number) OVER (PARTITION BY serial_number, src_file) AS here,
        count(serial_number) OVER (PARTITION BY serial_number) AS anywhere
    FROM header_records
)
SELECT f.src_file, count(src_row) AS records,
    (
        SELECT count(*) FROM header_names n
        WHERE n.src_file = f.src_file AND name NOT IN (
            'serial_number', 'gage_type', 'manufacturer', 'model_number', 'graduation', 'procedure_name',
            'procedure_number', 'sn_gage_used_to_cal', 'date_calibrated', 'calibrated_by',
            'checkpoint_a_value', 'checkpoint_b_value', 'checkpoint_c_value', 'status', 'notes'
        )
    ) AS unknown_columns,
    count(src_row) FILTER (serial_number IS NULL) AS null_serials,
    count(*) FILTER (
        greatest(length(gage_type), length(manufacturer), length(model_number)) > 100
        OR greatest(length(serial_number), length(procedure_name), length(procedure_number)) > 50
        OR greatest(length(sn_gage_used_to_cal), length(calibrated_by)) > 50
        OR greatest(length(graduation), length(status)) > 20
        OR greatest(length(checkpoint_a_value), length(checkpoint_b_value), length(checkpoint_c_value)) > 20
    ) AS too_long,
    count(raw_date) - count(date_calibrated) AS bad_dates,
    count(*) FILTER (here > 1) AS repeated_in_file,
    count(*) FILTER (serial_number IN (SELECT serial_number FROM gage_snapshot)) AS already_stored,
    count(*) FILTER (anywhere > here) AS in_other_files
FROM (SELECT DISTINCT src_file FROM headed_rows) f LEFT JOIN flagged USING (src_file)
GROUP BY f.src_file
