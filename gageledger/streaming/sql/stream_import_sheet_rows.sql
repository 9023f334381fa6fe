WITH incoming AS (
    SELECT serial_number, final_attributes, count(*) AS events, sum(list_count(readings)) AS n,
        max(date_calibrated) AS day
    FROM valid_rows
    GROUP BY ALL
), known AS (
    SELECT serial_number, count(DISTINCT c.id) AS events, count(m.id) AS n, max(date_calibrated) AS day
    FROM gages g
    LEFT JOIN calibrations c ON c.gage_id = g.id
    LEFT JOIN calibration_measurements m ON m.calibration_id = c.id
    GROUP BY serial_number
)
SELECT serial_number, final_attributes.*, k.events IS NULL AS is_new, i.events + coalesce(k.events, 0) AS calibrations,
    (i.n + coalesce(k.n, 0))::BIGINT AS measurements, greatest(i.day, k.day) AS last_date
FROM incoming i LEFT JOIN known k USING (serial_number)
