WITH open_rows AS (
    SELECT serial_number, date_calibrated FROM valid_rows
    QUALIFY bool_and(lower(status) = 'failed') OVER (
        PARTITION BY serial_number ORDER BY date_calibrated DESC, position DESC
    )
)
SELECT serial_number, count(*) AS failures, min(date_calibrated) AS failed_since, max(date_calibrated) AS last_failed
FROM open_rows
GROUP BY serial_number
