SELECT DISTINCT src_file, src_row
FROM (SELECT src_file, src_row, unnest(cells) AS cell FROM headed_rows WHERE src_row > 1)
WHERE trimmed(cell.text) <> ''
