WITH cells AS (
    SELECT *, trimmed(raw) AS text
    FROM (SELECT * FROM sheet_rows UNION ALL BY NAME SELECT NULL AS src_file) UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (COLUMNS(* EXCLUDE (src_file, src_row, received_at, serial_kind, date_kind)))
    )
)
SELECT column_name, count(src_file) - count(raw) AS null_count, count(*) FILTER (text = '') AS blank_count,
    count(*) FILTER (text <> '' AND text <> raw) AS padded_count, count(DISTINCT nullif(text, '')) AS distinct_values,
    max(length(text))::INT AS max_length, count(raw) FILTER (column_name IN split(errors, ',')) AS invalid_count
FROM cells LEFT JOIN judged_rows USING (src_file, src_row)
GROUP BY column_name
