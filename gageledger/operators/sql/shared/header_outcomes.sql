-- Why each batch fails, if it does, found by inserting the contested ones one after the other.
WITH RECURSIVE faults AS (
    SELECT src_file, records, in_other_files, CASE
        WHEN unknown_columns > 0 THEN 'unknown_columns'
        WHEN null_serials > 0 THEN 'null_serials'
        WHEN too_long > 0 THEN 'too_long'
        WHEN bad_dates > 0 THEN 'bad_dates'
        WHEN repeated_in_file > 0 THEN 'repeated_in_file'
        WHEN already_stored > 0 THEN 'already_stored'
    END AS fault
    FROM header_checks
), queue AS MATERIALIZED (
    SELECT src_file, row_number() OVER (ORDER BY src_file) AS turn, list(serial_number) AS serials
    FROM faults JOIN header_records USING (src_file)
    WHERE fault IS NULL AND in_other_files > 0
    GROUP BY src_file
), walk AS (
    SELECT 0::BIGINT AS turn, NULL::VARCHAR AS src_file, false AS lost, []::VARCHAR[] AS taken
    UNION ALL
    SELECT q.turn, q.src_file, list_has_any(taken, serials), if(list_has_any(taken, serials), taken, taken || serials)
    FROM walk w JOIN queue q ON q.turn = w.turn + 1
)
SELECT src_file, records, if(lost, 'in_earlier_batch', fault) AS reason
FROM faults LEFT JOIN walk USING (src_file)
