WITH points AS (
    SELECT gage_id, checkpoint, calibration_id, date_calibrated, avg(value) AS y
    FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id JOIN gages g ON g.id = gage_id
    WHERE value IS NOT NULL AND checkpoint IN ('A', 'B', 'C')
    GROUP BY ALL
)
SELECT gage_id, checkpoint, count(*) AS points, min(date_calibrated) AS first_date, max(date_calibrated) AS last_date,
    regr_slope(y, (date_calibrated - DATE '1970-01-01') / 365) AS drift_per_year
FROM points
GROUP BY gage_id, checkpoint
HAVING count(DISTINCT date_calibrated) >= 3
