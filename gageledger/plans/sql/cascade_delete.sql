WITH gone_gages AS (
    SELECT id FROM gages WHERE id IN (SELECT gage_id FROM delete_requests)
), gone_calibrations AS (
    SELECT id, coalesce(id IN (SELECT calibration_id FROM delete_requests), false) AS requested
    FROM calibrations
    WHERE requested OR gage_id IN (SELECT id FROM gone_gages)
)
SELECT 'gages' AS table_name, id, true AS requested FROM gone_gages
UNION ALL
SELECT 'calibrations', id, requested FROM gone_calibrations
UNION ALL
SELECT 'calibration_measurements', id, false
FROM calibration_measurements
WHERE calibration_id IN (SELECT id FROM gone_calibrations)
