WITH tops AS (
    SELECT p.gage_id, reached, depth, master_serial,
        CASE
            WHEN calibration_id IS NULL THEN 'uncalibrated' WHEN master_serial IS NULL THEN 'unnamed' ELSE 'outside'
        END AS ending
    FROM master_paths p JOIN current_masters m ON m.gage_id = reached
    WHERE master_id IS NULL
)
SELECT id AS gage_id, coalesce(ending, 'cycle') AS ending, reached AS top_gage_id, depth,
    master_serial AS outside_serial
FROM gages LEFT JOIN tops ON gage_id = id
