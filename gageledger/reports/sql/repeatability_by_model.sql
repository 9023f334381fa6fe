WITH measured AS (
    SELECT model_number, gage_id, calibration_id, checkpoint, value,
        avg(value) OVER (PARTITION BY calibration_id, checkpoint) AS set_mean
    FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id JOIN gages g ON g.id = gage_id
    WHERE value IS NOT NULL AND checkpoint IN ('A', 'B', 'C')
), reading_sets AS (
    SELECT model_number, gage_id, checkpoint, set_mean, count(*) AS n, sum((value - set_mean) ^ 2) AS squares,
        avg(set_mean) OVER (PARTITION BY gage_id, checkpoint) AS gage_mean
    FROM measured
    GROUP BY model_number, gage_id, calibration_id, checkpoint, set_mean
)
SELECT model_number, count(DISTINCT gage_id) AS gages, count(*) AS reading_sets,
    sqrt(sum(squares) / nullif(sum(n) - count(*), 0)) AS repeatability,
    sqrt(sum((set_mean - gage_mean) ^ 2) / nullif(count(*) - count(DISTINCT (gage_id, checkpoint)), 0))
        AS between_calibrations
FROM reading_sets
GROUP BY model_number
