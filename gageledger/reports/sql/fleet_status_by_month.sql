WITH known AS (
    SELECT * FROM calibrations WHERE gage_id IN (SELECT id FROM gages)
), months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(date_calibrated)), max(date_calibrated), INTERVAL 1 MONTH)
    )) AS month_end
    FROM known
), states AS (
    SELECT month_end, CASE
        WHEN lower(status) = 'failed' THEN 'failed' WHEN month_end - date_calibrated > 365 THEN 'overdue' ELSE 'fine'
    END AS state
    FROM months JOIN known ON date_calibrated <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, gage_id ORDER BY date_calibrated DESC, id DESC) = 1
)
SELECT month_end, count(*) FILTER (state = 'fine') AS in_calibration,
    count(*) FILTER (state = 'overdue') AS overdue, count(*) FILTER (state = 'failed') AS failed
FROM states
GROUP BY month_end
