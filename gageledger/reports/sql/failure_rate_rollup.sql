SELECT (3 - grouping(gage_type) - grouping(manufacturer) - grouping(model_number))::INT AS depth,
    gage_type, manufacturer, model_number, count(DISTINCT g.id) AS gages, count(*) AS calibrations,
    count(*) FILTER (lower(status) = 'failed') AS failures, failures / count(*) AS failure_rate
FROM gages g JOIN calibrations c ON c.gage_id = g.id
GROUP BY ROLLUP (gage_type, manufacturer, model_number)
HAVING count(*) > 0
