SELECT src_file, src_row, r.serial_number, r.date_calibrated, r.sn_gage_used_to_cal AS master_serial,
    c.date_calibrated AS master_date,
    CASE
        WHEN coalesce(master_serial, '') = '' THEN 'unnamed'
        WHEN m.id IS NULL THEN 'unknown'
        WHEN c.id IS NULL THEN 'uncalibrated'
        WHEN lower(c.status) = 'failed' THEN 'failed'
        WHEN r.date_calibrated - master_date > 365 THEN 'expired'
    END AS alert
FROM valid_rows r
LEFT JOIN gages m ON m.serial_number = nullif(r.sn_gage_used_to_cal, '')
LEFT JOIN calibrations c ON c.gage_id = m.id AND c.date_calibrated <= r.date_calibrated
QUALIFY row_number() OVER (PARTITION BY position ORDER BY c.date_calibrated DESC, c.id DESC) = 1 AND alert IS NOT NULL
