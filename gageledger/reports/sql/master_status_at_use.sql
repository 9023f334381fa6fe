SELECT id AS calibration_id, master_id, basis_id AS master_calibration_id,
    (date_calibrated - basis_date)::INT AS age_days,
    CASE
        WHEN coalesce(sn_gage_used_to_cal, '') = '' THEN 'unnamed'
        WHEN master_id IS NULL THEN 'unknown'
        WHEN basis_id IS NULL THEN 'uncalibrated'
        WHEN basis_failed THEN 'failed'
        WHEN age_days > 365 THEN 'expired'
        ELSE 'valid'
    END AS state
FROM master_bases
