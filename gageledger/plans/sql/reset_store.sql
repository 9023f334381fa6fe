SELECT 'gages' AS relation, count(*) AS rows_before, 0::BIGINT AS rows_after, 9 AS column_count FROM gages
UNION ALL SELECT 'calibrations', count(*), 0, 11 FROM calibrations
UNION ALL SELECT 'calibration_measurements', count(*), 0, 5 FROM calibration_measurements
UNION ALL SELECT 'gage_snapshot', count(*), 0, 17 FROM gage_snapshot
UNION ALL SELECT 'calibration_summary', count(*), 0, 24 FROM summary_rows
