WITH lives AS (
    SELECT gage_type, min(date_calibrated) FILTER (lower(status) = 'failed') AS failed_on,
        (coalesce(failed_on, max(date_calibrated)) - min(date_calibrated))::INT AS days
    FROM gages g JOIN calibrations c ON c.gage_id = g.id
    GROUP BY g.id, gage_type
), steps AS (
    SELECT gage_type, days,
        (SELECT count(*) FROM lives o WHERE o.gage_type IS NOT DISTINCT FROM l.gage_type AND o.days >= l.days)
            AS at_risk,
        count(*) AS failures
    FROM lives l
    WHERE failed_on IS NOT NULL
    GROUP BY gage_type, days
)
SELECT *, product((at_risk - failures) / at_risk) OVER (PARTITION BY gage_type ORDER BY days) AS survival FROM steps
