-- The built-in edit distance counts bytes, so one edit is spelled out in code points here.
WITH incoming AS (
    SELECT serial_number AS new_serial, count(*) AS row_count,
        translate(serial_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM valid_rows ANTI JOIN gages USING (serial_number)
    WHERE serial_number <> ''
    GROUP BY serial_number
), known AS (
    SELECT id AS gage_id, serial_number AS stored_serial,
        translate(serial_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b
    FROM gages
    WHERE serial_number <> ''
)
SELECT new_serial, gage_id, stored_serial, (a <> b)::INT AS distance, row_count
FROM incoming JOIN known ON CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:])
    FOR i IN range(length(a) + 1)
]) END
