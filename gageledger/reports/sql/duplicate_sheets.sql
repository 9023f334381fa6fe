WITH lines AS (
    SELECT src_file, src_row, [*COLUMNS(* EXCLUDE (src_file, src_row, received_at, serial_kind, date_kind))] AS texts
    FROM sheet_rows
)
SELECT src_file, min(src_file) OVER same AS original_file, len(content) AS row_count, count(*) OVER same AS group_size
FROM (SELECT src_file, list(to_json(texts) ORDER BY src_row) AS content FROM lines GROUP BY src_file)
WINDOW same AS (PARTITION BY content)
QUALIFY src_file <> original_file
