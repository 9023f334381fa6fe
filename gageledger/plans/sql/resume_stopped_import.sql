WITH parts AS (
    SELECT serial_number, 0 AS turn,
        struct_pack(gage_type, manufacturer, model_number, graduation, procedure, procedure_number) AS attributes,
        count(DISTINCT c.id) AS events, count(m.id) AS n, sum(value) AS total
    FROM gages g
    LEFT JOIN calibrations c ON c.gage_id = g.id
    LEFT JOIN calibration_measurements m ON m.calibration_id = c.id
    GROUP BY ALL
    UNION ALL
    SELECT serial_number, position, final_attributes, 1, list_count(readings), list_sum(readings) FROM valid_rows
)
SELECT serial_number, unnest(last(attributes ORDER BY turn)), sum(events)::BIGINT AS calibrations,
    sum(n)::BIGINT AS measurements, sum(total)::DECIMAL(28, 5) AS value_sum
FROM parts
GROUP BY serial_number
