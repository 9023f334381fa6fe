WITH lines AS (
    SELECT src_file, src_row, [*COLUMNS(* EXCLUDE (src_file, src_row, received_at, serial_kind, date_kind))] AS texts
    FROM sheet_rows
), members AS (
    SELECT src_file, line, count(*) OVER (PARTITION BY src_file) AS size
    FROM (
        SELECT DISTINCT src_file, to_json(l.texts) AS line
        FROM lines l JOIN judged_rows USING (src_file, src_row)
        WHERE found
    )
)
SELECT a.src_file AS file_a, b.src_file AS file_b, count(*) AS shared_rows,
    shared_rows / (a.size + b.size - shared_rows) AS similarity
FROM members a JOIN members b ON a.line = b.line AND a.src_file < b.src_file
GROUP BY a.src_file, b.src_file, a.size, b.size
HAVING similarity >= 0.7
