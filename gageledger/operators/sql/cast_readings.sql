SELECT text, count(*) AS cells, reading(text) AS value
FROM (SELECT unnest([a1, a2, a3, b1, b2, b3, c1, c2, c3]) AS text FROM sheet_rows)
WHERE text IS NOT NULL
GROUP BY text
