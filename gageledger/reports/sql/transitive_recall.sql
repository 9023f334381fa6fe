WITH RECURSIVE walk AS (
    SELECT id AS calibration_id, gage_id, id AS reached, gage_id AS reached_gage, false AS failed, [id] AS path
    FROM calibrations
    UNION ALL
    SELECT w.calibration_id, w.gage_id, basis_id, master_id, basis_failed, list_append(path, basis_id)
    FROM walk w JOIN master_bases b ON b.id = w.reached
    WHERE NOT failed AND NOT list_contains(path, basis_id)
)
SELECT calibration_id, gage_id, reached AS failed_calibration_id, reached_gage AS failed_gage_id,
    (len(path) - 1)::INT AS hops
FROM walk
WHERE failed
