SELECT src_file, src_row, serial_number, date_calibrated, calibrated_by, sn_gage_used_to_cal,
    list_count(readings) AS measurements, count(*) OVER same_event - 1 AS repeats
FROM valid_rows r
WHERE NOT EXISTS (
    SELECT 1 FROM calibrations c JOIN gages g ON g.id = c.gage_id
    WHERE g.serial_number = r.serial_number AND c.date_calibrated = r.date_calibrated
        AND c.calibrated_by IS NOT DISTINCT FROM r.calibrated_by
        AND c.sn_gage_used_to_cal IS NOT DISTINCT FROM r.sn_gage_used_to_cal
)
WINDOW same_event AS (PARTITION BY serial_number, date_calibrated, calibrated_by, sn_gage_used_to_cal)
QUALIFY position = min(position) OVER same_event
