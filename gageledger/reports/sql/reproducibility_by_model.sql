WITH reading_sets AS (
    SELECT model_number, gage_id, checkpoint, calibrated_by, avg(value) AS set_mean
    FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id JOIN gages g ON g.id = gage_id
    WHERE value IS NOT NULL AND checkpoint IN ('A', 'B', 'C') AND calibrated_by <> ''
    GROUP BY model_number, gage_id, checkpoint, calibrated_by, calibration_id
), levels AS (
    SELECT model_number, gage_id, checkpoint, calibrated_by,
        avg(set_mean) - avg(avg(set_mean)) OVER comparison AS difference, count(*) OVER comparison > 1 AS compared
    FROM reading_sets
    GROUP BY model_number, gage_id, checkpoint, calibrated_by
    WINDOW comparison AS (PARTITION BY gage_id, checkpoint)
)
SELECT model_number,
    count(DISTINCT gage_id) FILTER (compared) AS gages,
    count(DISTINCT calibrated_by) FILTER (compared) AS technicians,
    count(DISTINCT (gage_id, checkpoint)) FILTER (compared) AS comparisons,
    sqrt(sum(difference ^ 2) FILTER (compared) / (count(*) FILTER (compared) - comparisons)) AS reproducibility
FROM levels
GROUP BY model_number
