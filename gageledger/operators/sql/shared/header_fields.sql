-- One row per record and column name.
SELECT src_file, src_row, name, cells[place].kind AS kind, cells[place].text AS text,
    nullif(if(
        kind = 'datetime', regexp_replace(trimmed(text), '^(\d{4}-\d\d-\d\d) ', '\1T'), trimmed(text)
    ), '') AS value
FROM headed_rows JOIN header_names USING (src_file)
WHERE src_row > 1 AND list_bool_or([trimmed(cell.text) <> '' FOR cell IN cells])
