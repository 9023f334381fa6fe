-- The rows that a database's constraints admit, of the store and of its earlier copy.
WITH g AS (
    FROM (SELECT 'store' AS side, * FROM gages UNION ALL BY NAME SELECT 'copy' AS side, * FROM published_gages)
    WHERE greatest(length(gage_type), length(manufacturer), length(model_number), 0) <= 100
        AND greatest(length(serial_number), length(procedure), length(procedure_number)) <= 50
        AND greatest(length(graduation), 0) <= 20
), c AS (
    FROM (
        SELECT 'store' AS side, * FROM calibrations
        UNION ALL BY NAME SELECT 'copy' AS side, * FROM published_calibrations
    ) child
    WHERE (gage_id IS NULL OR gage_id IN (SELECT id FROM g WHERE g.side = child.side))
        AND greatest(length(sn_gage_used_to_cal), length(calibrated_by), 0) <= 50
        AND greatest(length(checkpoint_a_value), length(checkpoint_b_value), length(checkpoint_c_value), 0) <= 20
        AND greatest(length(status), 0) <= 20
), m AS (
    FROM (
        SELECT 'store' AS side, * FROM calibration_measurements
        UNION ALL BY NAME SELECT 'copy' AS side, * FROM published_measurements
    ) child
    WHERE (calibration_id IS NULL OR calibration_id IN (SELECT id FROM c WHERE c.side = child.side))
        AND length(checkpoint) <= 1
    QUALIFY calibration_id IS NULL OR id = max(id) OVER (PARTITION BY side, calibration_id, checkpoint, reading_number)
)
SELECT 'gages' AS table_name, * FROM g
UNION ALL BY NAME SELECT 'calibrations' AS table_name, * FROM c
UNION ALL BY NAME SELECT 'calibration_measurements' AS table_name, * FROM m
