WITH errors AS (
    SELECT gage_type, gage_id, serial_number, calibration_id, max(abs(value)) AS worst_deviation,
        (worst_deviation * 100000)::BIGINT / (reading(graduation) * 100000)::BIGINT AS error_ratio
    FROM calibration_measurements JOIN latest_calibrations c ON c.id = calibration_id JOIN gages g ON g.id = gage_id
    WHERE value IS NOT NULL AND reading(graduation) > 0
    GROUP BY gage_type, gage_id, serial_number, calibration_id, graduation
)
SELECT gage_type, row_number() OVER (PARTITION BY gage_type ORDER BY error_ratio DESC, gage_id)::INT AS position,
    * EXCLUDE (gage_type)
FROM errors
QUALIFY position <= 10
