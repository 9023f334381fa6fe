WITH points AS (
    SELECT calibration_id, gage_id, date_calibrated, avg(value) AS mean_value
    FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id
    WHERE value IS NOT NULL AND gage_id IS NOT NULL
    GROUP BY ALL
)
SELECT calibration_id, gage_id, mean_value, (count(*) OVER baseline)::INT AS baseline_points,
    avg(mean_value) OVER baseline AS center, stddev_samp(mean_value) OVER baseline AS sigma,
    abs(mean_value - center) > 3 * sigma + 1e-9 AS out_of_control
FROM points
WINDOW baseline AS (
    PARTITION BY gage_id ORDER BY date_calibrated, calibration_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_points >= 5
