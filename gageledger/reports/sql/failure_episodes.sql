WITH placed AS (
    SELECT *, row_number() OVER history AS place, lead(date_calibrated) OVER history AS next_date
    FROM calibrations
    WHERE gage_id IS NOT NULL
    WINDOW history AS (PARTITION BY gage_id ORDER BY date_calibrated, id)
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY gage_id ORDER BY place) AS island
    FROM placed
    WHERE lower(status) = 'failed'
)
SELECT arg_min(id, place) AS first_calibration_id, gage_id, count(*) AS failures,
    min(date_calibrated) AS start_date, max(date_calibrated) AS last_failed_date,
    last(next_date ORDER BY place) AS recovered_date, (recovered_date - start_date)::INT AS days_out
FROM failed
GROUP BY gage_id, island
