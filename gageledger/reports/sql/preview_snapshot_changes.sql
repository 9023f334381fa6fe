WITH pairs AS (
    SELECT serial_number, src_file, src_row, to_json(s) AS was, to_json(w) AS now, unnest(json_keys(was)) AS column_name
    FROM gage_snapshot s JOIN snapshot_rows w USING (serial_number)
    WHERE wins
)
SELECT serial_number, column_name, was->>column_name AS old_value, now->>column_name AS new_value, src_file, src_row
FROM pairs
WHERE column_name NOT IN ('id', 'updated_at') AND old_value IS DISTINCT FROM new_value
