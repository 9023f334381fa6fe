SELECT id AS calibration_id, gage_id, date_calibrated, lag(id) OVER history AS previous_id,
    (date_calibrated - lag(date_calibrated) OVER history)::INT AS days_since, days_since > 365 AS late,
    lag(status) OVER history AS previous_status, status
FROM calibrations
WHERE gage_id IS NOT NULL
WINDOW history AS (PARTITION BY gage_id ORDER BY date_calibrated, id)
QUALIFY previous_id IS NOT NULL
