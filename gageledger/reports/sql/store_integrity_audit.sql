SELECT 'blank_serial' AS check_name, count(*) AS row_count, min(id) AS first_id
FROM gages WHERE trimmed(serial_number) = ''
UNION ALL SELECT 'never_calibrated', count(*), min(g.id) FROM gages g ANTI JOIN calibrations c ON c.gage_id = g.id
UNION ALL SELECT 'null_gage', count(*), min(id) FROM calibrations WHERE gage_id IS NULL
UNION ALL SELECT 'unknown_gage', count(*), min(id)
FROM calibrations WHERE gage_id IS NOT NULL AND gage_id NOT IN (SELECT id FROM gages)
UNION ALL SELECT 'incomplete', count(*), min(id)
FROM calibrations LEFT JOIN pivoted_readings ON calibration_id = id
WHERE list_count([a1, a2, a3, b1, b2, b3, c1, c2, c3]) < 9
UNION ALL SELECT 'null_calibration', count(*), min(id) FROM calibration_measurements WHERE calibration_id IS NULL
UNION ALL SELECT 'unknown_calibration', count(*), min(id)
FROM calibration_measurements WHERE calibration_id IS NOT NULL AND calibration_id NOT IN (SELECT id FROM calibrations)
UNION ALL SELECT 'repeated_key', count(*), min(id) FROM (
    SELECT id FROM calibration_measurements
    QUALIFY count(calibration_id) OVER (PARTITION BY calibration_id, checkpoint, reading_number) > 1
)
UNION ALL SELECT 'outside_summary', count(*), min(id)
FROM calibration_measurements WHERE checkpoint NOT IN ('A', 'B', 'C') OR reading_number NOT IN (1, 2, 3)
UNION ALL SELECT 'null_value', count(*), min(id) FROM calibration_measurements WHERE value IS NULL
