-- The gages of the valid sheet rows, as the load writes them.
SELECT coalesce(g.id, first_position + (SELECT coalesce(max(id), 0) FROM gages)) AS id,
    serial_number, final_attributes.*, if(g.id IS NULL, TIMESTAMP '2027-01-01', created_at) AS created_at
FROM (SELECT serial_number, final_attributes, min(position) AS first_position FROM valid_rows GROUP BY ALL)
LEFT JOIN gages g USING (serial_number)
