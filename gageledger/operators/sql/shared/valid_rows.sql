-- The sheet rows that the normalized load accepts, each with the final attributes of its gage.
SELECT *,
    last(struct_pack(gage_type, manufacturer, model_number, graduation, procedure, procedure_number)) OVER (
        PARTITION BY serial_number ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    ) AS final_attributes
FROM judged_rows
WHERE found AND errors = ''
