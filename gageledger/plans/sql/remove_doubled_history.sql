WITH readings AS (
    SELECT calibration_id AS id, list_sort(list(DISTINCT (checkpoint, reading_number, value))) AS cells, count(*) AS n
    FROM calibration_measurements
    GROUP BY calibration_id
)
SELECT id AS calibration_id,
    min(id) OVER (
        PARTITION BY gage_id, sn_gage_used_to_cal, date_calibrated, calibrated_by,
            checkpoint_a_value, checkpoint_b_value, checkpoint_c_value, status, notes, cells
    ) AS kept_id,
    gage_id, coalesce(n, 0) AS measurements_removed
FROM calibrations LEFT JOIN readings USING (id)
WHERE gage_id IS NOT NULL
QUALIFY id > kept_id
