-- The column names of each headed file, each with its rightmost column.
SELECT src_file, trimmed(cell.text) AS name, max(place) AS place, count(*) AS uses
FROM (SELECT src_file, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM headed_rows WHERE src_row = 1)
WHERE name <> ''
GROUP BY ALL
