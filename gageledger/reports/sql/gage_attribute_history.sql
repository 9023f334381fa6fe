WITH described AS (
    SELECT serial_number, src_file, src_row, position,
        struct_pack(gage_type, manufacturer, model_number, graduation, procedure, procedure_number) AS attributes
    FROM valid_rows
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY position)
        - row_number() OVER (PARTITION BY serial_number, attributes ORDER BY position) AS island
    FROM described
)
SELECT serial_number, row_number() OVER (PARTITION BY serial_number ORDER BY min(position)) AS version,
    unnest(attributes), arg_min(src_file, position) AS src_file, arg_min(src_row, position) AS src_row,
    count(*) AS row_count, version = count(*) OVER (PARTITION BY serial_number) AS is_current
FROM islands
GROUP BY serial_number, attributes, island
