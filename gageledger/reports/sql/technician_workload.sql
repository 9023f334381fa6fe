SELECT calibrated_by, date_trunc('month', date_calibrated)::DATE AS month_start, count(*) AS calibrations,
    count(DISTINCT gage_id) AS gages, count(DISTINCT date_calibrated) AS working_days,
    count(*) FILTER (lower(status) = 'failed') AS failures,
    median(created_at::DATE - date_calibrated)::DOUBLE AS median_delay_days
FROM calibrations
GROUP BY ALL
