SELECT calibration_id, checkpoint,
    CASE checkpoint WHEN 'A' THEN checkpoint_a_value WHEN 'B' THEN checkpoint_b_value ELSE checkpoint_c_value END
        AS nominal,
    count(*) AS readings, avg(value) AS mean_value, (max(value) - min(value))::DECIMAL(11, 5) AS value_range,
    stddev_samp(value) AS std_dev
FROM calibration_measurements JOIN calibrations c ON c.id = calibration_id
WHERE value IS NOT NULL AND checkpoint IN ('A', 'B', 'C')
GROUP BY ALL
